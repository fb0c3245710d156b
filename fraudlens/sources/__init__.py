"""Declared schemas, table readers and report writers."""

from fraudlens.sources.tables import (
    CARD_SCHEMA,
    FOREST_NODES_SCHEMA,
    IP_RANGES_SCHEMA,
    MODEL_SCORES_SCHEMA,
    PURCHASES_SCHEMA,
    RAW_INPUTS,
    load_raw_inputs,
    raw_input_sizes,
    read_table,
    require_paths,
    table_path,
)

__all__ = [
    "CARD_SCHEMA",
    "FOREST_NODES_SCHEMA",
    "IP_RANGES_SCHEMA",
    "MODEL_SCORES_SCHEMA",
    "PURCHASES_SCHEMA",
    "RAW_INPUTS",
    "load_raw_inputs",
    "raw_input_sizes",
    "read_table",
    "require_paths",
    "table_path",
]
