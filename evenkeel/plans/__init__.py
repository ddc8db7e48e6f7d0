"""Query execution utilities: size estimation, materialization and plan inspection."""
