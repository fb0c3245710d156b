"""Reading the raw inputs with declared schemas (never inferred).

Inputs live in one folder as ``<name>.parquet`` (the default) or ``<name>.csv`` with a
header row. A missing input is reported together with every other missing input in one
error, before any job starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Row ids that a table may lack; they are null then.
ROW_IDS = {"purchase_id", "card_tx_id"}

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_time", T.StringType()),
        T.StructField("purchase_time", T.StringType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("class", T.IntegerType()),
    ]
)

IP_RANGES_SCHEMA = T.StructType(
    [
        T.StructField("lower_bound_ip_address", T.StringType()),
        T.StructField("upper_bound_ip_address", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

CARD_FEATURES = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]

CARD_SCHEMA = T.StructType(
    [T.StructField("card_tx_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in CARD_FEATURES]
    + [T.StructField("Class", T.IntegerType())]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

FOREST_NODES_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("impurity", T.DoubleType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "card_transactions": CARD_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "forest_nodes": FOREST_NODES_SCHEMA,
}

# The three raw inputs of the prepare stage.
RAW_INPUTS = ("purchases", "ip_ranges", "card_transactions")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def require_paths(spark: SparkSession, paths: dict[str, str]) -> None:
    """Raise one FileNotFoundError naming every input whose path does not exist."""
    missing = [f"{name} ({path})" for name, path in paths.items() if not _exists(spark, path)]
    if missing:
        raise FileNotFoundError("missing inputs: " + ", ".join(missing))


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", null_value: str = "") -> DataFrame:
    """Read one input with its declared schema (CSV: ``null_value`` marks a missing field)."""
    path = table_path(root, name, fmt)
    schema = SCHEMAS[name]
    if fmt == "csv":
        # Columns are bound by the names in the header, in any order. Exports carry no row ids.
        # A quoted field may hold commas, doubled quotes and line breaks. A file is read by one task
        # then, so large exports should come as a folder of files.
        reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
        header = reader.csv(path).columns
        missing = [f.name for f in schema if f.name not in header and f.name not in ROW_IDS]
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        declared = {f.name: f.dataType for f in schema}
        found = T.StructType([T.StructField(c, declared.get(c, T.StringType())) for c in header])
        # Padding is data here (it is normalised later), so the reader keeps it.
        rows = (
            reader.schema(found)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", null_value)
            .csv(path)
        )
        return rows.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    return spark.read.schema(schema).parquet(path)


def load_raw_inputs(
    spark: SparkSession, root: str, fmt: str = "parquet", names: tuple[str, ...] = RAW_INPUTS, null_value: str = ""
) -> dict[str, DataFrame]:
    """Read the raw inputs after checking that all exist; fails naming every missing one."""
    require_paths(spark, {n: table_path(root, n, fmt) for n in names})
    return {n: read_table(spark, root, n, fmt, null_value) for n in names}


def raw_input_sizes(inputs: dict[str, DataFrame]) -> DataFrame:
    """One row per input: its name, rows read (repeats included) and declared columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("input_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in inputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
