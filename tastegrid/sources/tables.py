"""Input tables for the two supported businesses: a marketplace with string ids and a shop with integer ids.

The item column is `asin` in the marketplace and `product_id` in the shop. Both are renamed to `item_id` on read
so that they can share the same operators; the original name is restored on output.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.sources import csv_files, files
from tastegrid.sources.workspace import materialize


@dataclass(frozen=True)
class Table:
    """An input table definition. `import_schema` is an optional wider schema for reading external files."""

    name: str
    schema: str
    has_csv_header: bool = False
    import_schema: str | None = None

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`, which may be a single Parquet file or a directory."""
        return f"{data_dir}/{self.name}.parquet"


HISTORY = Table("cleaned_ratings", "user_id string, asin string, rating string")
USER_MAPPING = Table("user_mapping", "user_id string, user_index bigint")
ITEM_MAPPING = Table("item_mapping", "asin string, item_index bigint")
FEED = Table(
    "rating_feed",
    "event_id bigint, user_id string, asin string, rating string, rated_at timestamp_ntz, received_at timestamp_ntz",
)
MARKET_USER_FACTORS = Table(
    "market_user_factors", "user_index bigint, features array<float>"
)
MARKET_ITEM_FACTORS = Table(
    "market_item_factors", "item_index bigint, features array<float>"
)

SHOP_RATINGS = Table(
    "ratings",
    "user_id bigint, product_id bigint, rating int",
    has_csv_header=True,
    import_schema="user_id bigint, product_id bigint, rating double",
)
UPLOADED_LINES = Table(
    "rating_lines", "file_name string, line_no bigint, line_text string"
)
PRODUCTS = Table(
    "products", "product_id bigint, product_name string", has_csv_header=True
)
USER_FACTORS = Table("user_factors", "user_id bigint, features array<float>")
PRODUCT_FACTORS = Table("product_factors", "product_id bigint, features array<float>")


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir`."""
    return _with_item_id(
        spark.read.schema(table.schema).parquet(table.path_in(data_dir))
    )


def read(
    spark: SparkSession,
    path: str,
    table: Table,
    csv_options: Mapping[str, str] | None = None,
    lazily: bool = False,
    with_place: bool = False,
) -> DataFrame:
    """Read a table from any path: as Parquet if the path or its files end in `.parquet`, otherwise as CSV.

    Jobs scan their inputs several times, so CSV is parsed once and materialized unless `lazily` is set.
    `with_place` adds `place`, a numeric row id derived from the position in the source files that distinguishes
    duplicate rows. For CSV it also depends on Spark's input splits.
    """
    schema = table.import_schema or table.schema
    drop_cols = [] if with_place else ["place"]
    if path.rstrip("/").endswith(".parquet") or files.matches_any(
        spark, f"{path}/*.parquet"
    ):
        typed_cols = (
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
        row_id = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("place")
        return _with_item_id(
            spark.read.parquet(path).select(*typed_cols, row_id).drop(*drop_cols)
        )
    read_csv = (
        csv_files.read_headed if table.has_csv_header else csv_files.read_headerless
    )
    parsed_df = _with_item_id(
        read_csv(spark, path, schema, with_place, **(csv_options or {}))
    )
    return parsed_df if lazily else materialize(parsed_df)


def read_stream(spark: SparkSession, path: str, table: Table, **options) -> DataFrame:
    """Read the Parquet files arriving at `path` as a stream with the table's schema."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so wrap a single file name in braces to make it a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return _with_item_id(
        spark.readStream.schema(table.schema).options(**options).parquet(path)
    )


def _with_item_id(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"asin": "item_id", "product_id": "item_id"})


def with_asin(df: DataFrame) -> DataFrame:
    """Rename `item_id` to the marketplace's `asin`."""
    return df.withColumnRenamed("item_id", "asin")


def with_product_id(df: DataFrame) -> DataFrame:
    """Rename `item_id` to the shop's `product_id`."""
    return df.withColumnRenamed("item_id", "product_id")
