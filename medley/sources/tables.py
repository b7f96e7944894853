"""Read input tables from a directory, each a Parquet file or directory named ``<table>.parquet``.

A configuration table may instead be ``<table>.csv`` with a header row, which is easier to edit.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from medley.config import (
    DEFAULT_WEIGHT,
    Arm,
    Blend,
    ConfigurationError,
    BlendEntry,
    Experiment,
    Model,
    Product,
)
from medley.sources.catalog_files import parse_catalog_ids, read_catalog_files
from medley.sources.files import Folder
from medley.sources.schemas import TABLE_SCHEMAS
from medley.sources.stored import (
    open_serving_table,
    load_active_splits,
    open_tastes_table,
)
from medley.sources.versioned import VersionedTable

# This limit bounds the size of every broadcast derived from the configuration tables.
MAX_CONFIGURATION_ROWS = 10_000


class Tables:
    """Reads the large tables as DataFrames and the four configuration tables as objects.

    ``id_files`` maps each entity class to a text file of IDs, used instead of catalog_lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        id_files: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.id_files = id_files

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    @property
    def catalog(self) -> DataFrame:
        """The distinct (entity_class, item_id) pairs to build lists for."""
        if self.id_files:
            return read_catalog_files(self.spark, self.id_files).distinct()
        return parse_catalog_ids(self["catalog_lines"]).distinct()

    @property
    def served(self) -> DataFrame:
        """The served_members table, if any, with all changes since published to ``data_dir``."""
        return self.serving_in(self.data_dir).read()

    def serving_in(self, out_dir: str) -> VersionedTable:
        """Open the serving table in ``out_dir``, seeded with the rows served from ``data_dir``."""
        if Folder(self.spark, out_dir).uri != Folder(self.spark, self.data_dir).uri:
            return open_serving_table(self.spark, out_dir, self.served)
        has_input = Folder(self.spark, self.path("served_members")).exists()
        return open_serving_table(
            self.spark, out_dir, self["served_members"] if has_input else None
        )

    @property
    def tastes(self) -> DataFrame:
        """The user_tastes table, or its refreshed copy if one has been written to ``data_dir``."""
        table = open_tastes_table(self.spark, self.data_dir)
        input_df = self["user_tastes"]
        return (
            input_df if table.is_unwritten() else table.read().select(*input_df.columns)
        )

    @cached_property
    def models(self) -> list[Model]:
        """The registered models, sorted by ID."""
        return [
            Model(
                row.model_id,
                row.key_template,
                row.model_name,
                row.source,
                row.store_type,
            )
            for row in self._configuration("model_registry", "model_id")
        ]

    @cached_property
    def products(self) -> list[Product]:
        """The products, in daily run order."""
        return [
            Product(
                r.product,
                r.entity_class,
                r.key_template,
                r.source,
                r.rerank_mode,
                r.run_order,
            )
            for r in self._configuration("blend_products", "run_order")
        ]

    @cached_property
    def blends(self) -> list[Blend]:
        """Every product with its weighted models, including invalid blends."""
        models = {model.model_id: model for model in self.models}
        entries = defaultdict(list)
        for row in self._configuration("blend_weights", "entry_no"):
            weight = DEFAULT_WEIGHT if row.weight is None else row.weight
            entries[row.product].append(
                BlendEntry(row.model_id, weight, models.get(row.model_id))
            )
        return [
            Blend(product, tuple(entries[product.name])) for product in self.products
        ]

    @cached_property
    def experiments(self) -> list[Experiment]:
        """All experiments, including invalid ones, with the active splits from ``data_dir``."""
        products = {product.name: product for product in self.products}
        arms = defaultdict(list)
        for row in self._configuration("experiment_arms", "arm_no"):
            arms[row.experiment].append(
                Arm(row.arm_no, row.rate, products.get(row.product))
            )
        configured = [Experiment(name, tuple(arms[name])) for name in sorted(arms)]
        return load_active_splits(self.spark, self.data_dir, configured)

    def _configuration(self, table: str, order: str) -> list[Row]:
        if Folder(self.spark, self.data_dir).exists(f"{table}.csv"):
            reader = self.spark.read.options(
                header=True, enforceSchema=False, mode="FAILFAST"
            )
            config_df = reader.csv(f"{self.data_dir}/{table}.csv", TABLE_SCHEMAS[table])
        else:
            config_df = self[table]
        rows = config_df.take(MAX_CONFIGURATION_ROWS + 1)
        if len(rows) > MAX_CONFIGURATION_ROWS:
            raise ConfigurationError(
                f"{table} has more than {MAX_CONFIGURATION_ROWS} rows"
            )
        return sorted(rows, key=lambda row: row[order])
