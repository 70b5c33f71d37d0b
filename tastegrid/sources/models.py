"""Factor model persistence, either in a standalone directory or in a versioned model registry."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.indexing import Mappings
from tastegrid.operators.model import DEFAULT_RANK, FactorModel
from tastegrid.operators.sides import SIDES, map_sides_concurrently
from tastegrid.sources import tables
from tastegrid.sources.commits import Commit, CommitStore


def load_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the shop's saved model from the user and product factor tables in `data_dir`."""
    users, items = (
        tables.load(spark, data_dir, table)
        for table in (tables.USER_FACTORS, tables.PRODUCT_FACTORS)
    )
    return FactorModel(users, items, infer_rank(items, users))


def read_indexed_model(
    spark: SparkSession, users_path: str, items_path: str, mappings: Mappings
) -> FactorModel:
    """Read the marketplace's saved model and map its indices to the original ids, dropping unmapped vectors."""
    users = tables.read(spark, users_path, tables.MARKET_USER_FACTORS)
    items = tables.read(spark, items_path, tables.MARKET_ITEM_FACTORS)
    mapped_dfs = (
        mappings[side].join(df, side.index).drop(side.index)
        for side, df in zip(SIDES, (users, items))
    )
    return FactorModel(*mapped_dfs, infer_rank(items, users))


def infer_rank(*factor_dfs: DataFrame) -> int:
    """Return the vector length of the first non-empty factor table, or `DEFAULT_RANK` if all are empty."""
    for df in factor_dfs:
        if row := df.select("features").first():
            return len(row.features)
    return DEFAULT_RANK


def write_model(model: FactorModel, commit_dir: str) -> dict:
    """Write both factor tables to a commit directory and return the metadata that `read_model` needs."""
    map_sides_concurrently(
        model.users.sparkSession,
        lambda side: model.factors[side].write.parquet(f"{commit_dir}/{side.kind}s"),
    )
    return {
        "rank": model.rank,
        "schemas": {side.kind: df.schema.toDDL() for side, df in model.factors.items()},
    }


def read_model(spark: SparkSession, commit: Commit) -> FactorModel:
    """Read the model stored in a commit."""
    schemas = commit.notes["schemas"]
    users, items = (
        spark.read.schema(schemas[side.kind]).parquet(f"{commit.folder}/{side.kind}s")
        for side in SIDES
    )
    return FactorModel(users, items, commit.notes["rank"])


class ModelRegistry:
    """Versioned models with their hyperparameters and error metrics. Only a committed version can be promoted."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._models = CommitStore(spark, f"{root}/versions")
        self._promotions = CommitStore(spark, f"{root}/current")

    def publish(self, model: FactorModel, metadata: dict | None = None) -> int:
        """Save a model as the next version and return the version number."""
        version = self._models.next_version()
        self._models.once(
            version,
            lambda commit_dir: {**(metadata or {}), **write_model(model, commit_dir)},
        )
        return version

    def promote(self, version: int) -> None:
        """Make a published version the current one."""
        self._commit(version)
        self._promotions.once(
            self._promotions.next_version(), lambda _: {"version": version}
        )

    def replace_current(
        self, model: FactorModel, metadata: dict | None = None
    ) -> FactorModel:
        """Publish and promote a model, then return it reloaded from storage."""
        self.promote(self.publish(model, metadata))
        return self.load()

    def current_version(self) -> int | None:
        """Return the most recently promoted version, or None if there is none."""
        promotion = self._promotions.latest()
        return promotion.notes["version"] if promotion else None

    def load(self, version: int | None = None) -> FactorModel:
        """Load a model version, defaulting to the current one."""
        return read_model(self._spark, self._commit(version))

    def notes(self, version: int | None = None) -> dict:
        """Return the metadata of a version, defaulting to the current one."""
        return self._commit(version).notes

    def _commit(self, version: int | None) -> Commit:
        version = self.current_version() if version is None else version
        commit = None if version is None else self._models.find(version)
        if commit is None:
            raise LookupError(
                "no model is current"
                if version is None
                else f"no model version {version}"
            )
        return commit
