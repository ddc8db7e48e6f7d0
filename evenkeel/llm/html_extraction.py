"""Extracts the main text of web pages.

Each page is parsed into a flat sequence of text blocks. A decision tree classifies each block as content or
boilerplate from the word count and link density of the block and its neighbours (Kohlschütter, Fankhauser and Nejdl,
"Boilerplate Detection Using Shallow Text Features", 2010). These features cannot distinguish a paragraph from a
user comment or a long advert, so the tree also uses the type of the enclosing region, derived from the markup.
"""

from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    exists,
    get,
    lit,
    posexplode,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from evenkeel.llm.batches import text_udf
from evenkeel.llm.corpus import hash_sample_filter, unique_column_name
from evenkeel.llm.decision_tree import Tree, fit_tree, verdict
from evenkeel.llm.html_blocks import Block, extract_blocks

# In the example pages, this marker prefixes each main text block, and a line of equals signs separates pages.
_MAIN_MARK = "¶"
_PAGE_SEPARATOR = "\n=====\n"

_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        zip(
            Block._fields,
            (pa.string(), pa.int32(), pa.float64(), pa.bool_(), pa.bool_(), pa.bool_()),
        )
    )
)


def example_pages(spark: SparkSession) -> DataFrame:
    """Load a small, hand-labelled dataset of synthetic pages in common layouts, as `html` and `main_text`."""
    annotated_html = (
        resources.files(__package__)
        .joinpath("example_pages.txt")
        .read_text(encoding="utf-8")
    )
    rows = []
    for page in annotated_html.split(_PAGE_SEPARATOR):
        main_blocks = [
            block.text.removeprefix(_MAIN_MARK)
            for block in extract_blocks(page)
            if block.text.startswith(_MAIN_MARK)
        ]
        rows.append(
            {"html": page.replace(_MAIN_MARK, ""), "main_text": "\n".join(main_blocks)}
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def train_block_tree(labelled_pages: DataFrame, max_blocks: int = 200_000) -> Tree:
    """Train a block classifier on up to roughly `max_blocks` blocks.

    `labelled_pages` has the `html` of each page and its expected `main_text`, with one block per line.
    """
    main_blocks = split(coalesce("main_text", lit("")), "\n")

    def build_example(block: Column, index: Column) -> Column:
        features = (
            value.alias(name)
            for name, value in _block_features(col("page"), index).items()
        )
        return struct(
            array_contains(main_blocks, block["text"]).alias("is_main"), *features
        )

    blocks = _with_parsed_page(
        labelled_pages.select("html", "main_text"), "page"
    ).select(
        xxhash64("html").alias("draw"),
        posexplode(transform("page.blocks", build_example)),
    )
    examples = (
        blocks.where(
            hash_sample_filter(max_blocks / max(blocks.count(), 1), "draw", "pos")
        )
        .select("col.*")
        .toArrow()
    )
    label_col, *feature_cols = examples.column_names
    features = {name: examples[name].to_numpy() for name in feature_cols}
    # Counts mean different things in each region type, so split on region first to give each its own subtree.
    return fit_tree(
        features,
        examples[label_col].to_numpy().astype(bool),
        first=("set_apart", "in_article"),
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a `text` column with all `html` blocks that `tree` classifies as content, one per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Null or empty
    pages and pages without main text produce an empty string. Rows are processed independently, without a shuffle.
    Empty input returns an empty result, and existing columns with the output names are overwritten.
    """
    page = col(page_col := unique_column_name(pages, "_page"))
    main_blocks = F.filter(
        page["blocks"], lambda _, index: verdict(tree, _block_features(page, index))
    )
    return (
        _with_parsed_page(pages, page_col)
        .withColumn("text", array_join(main_blocks["text"], "\n"))
        .drop(page_col)
    )


def _with_parsed_page(pages: DataFrame, output_col: str) -> DataFrame:
    """Add a struct of the page's `blocks` and `has_article`, true if an article region has non-boilerplate text."""
    parse_udf = text_udf(
        pages.sparkSession,
        _parse_pages,
        from_arrow_type(_BLOCKS_ARROW_TYPE).simpleString(),
    )
    has_article = exists(
        output_col, lambda block: block["in_article"] & ~block["in_furniture"]
    )
    page = struct(col(output_col).alias("blocks"), has_article.alias("has_article"))
    return pages.withColumn(output_col, parse_udf("html")).withColumn(output_col, page)


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [list(extract_blocks(html)) for html in pages.to_pylist()], _BLOCKS_ARROW_TYPE
    )


def _block_features(page: Column, index: Column) -> dict[str, Column]:
    """Build the features for block `index` of a page. A missing neighbour has zero word count and link density."""
    block = page["blocks"][index]
    features = {
        "set_apart": block["in_furniture"]
        | (page["has_article"] & ~block["in_article"]),
        "in_article": block["in_article"] & ~block["in_furniture"],
        "heading": block["heading"],
    }
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        for metric in ("words", "link_density"):
            features[prefix + metric] = coalesce(
                get(page["blocks"], index + offset)[metric], lit(0)
            )
    return {name: value.cast("double") for name, value in features.items()}
