"""Load the vocabulary files of public tokenizers once and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

_MAX_BYTES = 64 * 1024 * 1024


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file. The file only needs to exist on the driver."""
    if os.path.getsize(path) > _MAX_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary: over {_MAX_BYTES} bytes"
        )
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
