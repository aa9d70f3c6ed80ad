"""Catalog of the extra columns that senders' files have added to a store's forms.

An extra column is the `nth` occurrence of a `header` in a file. Its `column` name in the form is
the header, with a numeric suffix on a case-insensitive collision. The catalog is append-only, so
names are stable. It is an ordinary table: loads never read a form's files to infer its schema and
never collect the headers to the driver, so the number of headers is unbounded.

Sites may be loaded concurrently. Each append commits a numbered version directory, which only one
load can create. On a conflict, the other load rereads the catalog and assigns its names again.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold import filesystem
from pulsefold.sinks.deliveries import DELIVERY_KEYS, TABLE, TableLayout
from pulsefold.sinks.forms import MONTH, RUN_ID, FormStore

_EXTRA_COLUMN_KEYS = [TABLE, "header", "nth"]
_CATALOG_SCHEMA = f"{TABLE} string, header string, nth int, column string"
_NUMERIC_SUFFIX_PATTERN = r"(?s)^(.*)_([0-9]+)\z"


@dataclass(frozen=True)
class ExtraColumnCatalog:
    """The extra column catalog of one `store`."""

    store: FormStore

    def read(self) -> DataFrame:
        """Return the `column` name assigned to each table, `header` and `nth`."""
        spark = self.store.spark
        if not filesystem.exists(spark, self._path):
            return spark.createDataFrame([], _CATALOG_SCHEMA).limit(0)
        return spark.read.schema(_CATALOG_SCHEMA).parquet(
            self._path, recursiveFileLookup=True
        )

    def leftmost(self, headers: Sequence[str]) -> dict[tuple[str, str], str]:
        """Map (table, header) to the column name of the first occurrence of each of `headers`."""
        first_occurrences = self.read().filter(
            F.col("header").isin(*headers) & (F.col("nth") == 1)
        )
        return {
            (table, header): column
            for table, header, _, column in first_occurrences.collect()
        }

    def announce(
        self, rows: DataFrame, layouts: Mapping[str, TableLayout]
    ) -> DataFrame:
        """Register the new `extra_fields` in `rows` and return each delivery's extra columns."""
        fields = rows.select(*DELIVERY_KEYS, F.inline("extra_fields")).drop("value")
        is_registered = False
        while not is_registered:
            is_registered = self._enter(
                fields.select(*_EXTRA_COLUMN_KEYS).distinct(), layouts
            )
        return fields.distinct().join(self.read(), _EXTRA_COLUMN_KEYS)

    def _enter(
        self, extra_columns: DataFrame, layouts: Mapping[str, TableLayout]
    ) -> bool:
        """Append the unregistered `extra_columns`. Return False if another load commits first."""
        spark = self.store.spark
        # Get the version before reading the catalog, so a commit between the two causes a conflict.
        latest_version = max(
            map(int, filesystem.glob(spark, self._path, "[0-9]*")), default=0
        )
        known_columns = self.read()
        version_path = f"{self._path}/{latest_version + 1:06d}"
        new_columns = extra_columns.join(known_columns, _EXTRA_COLUMN_KEYS, "anti")
        if latest_version and new_columns.isEmpty():
            return True
        staging_dir = filesystem.TemporaryDirectory(
            spark, filesystem.make_temp_sibling_path(version_path)
        )
        try:
            _name_columns(new_columns, known_columns, layouts).write.parquet(
                staging_dir.path, mode="append"
            )
            return staging_dir.keep_as(version_path)
        finally:
            staging_dir.remove()

    @property
    def _path(self) -> str:
        return f"{self.store.root}/catalogue/extra columns"


def _name_columns(
    new_columns: DataFrame, known_columns: DataFrame, layouts: Mapping[str, TableLayout]
) -> DataFrame:
    """Name `new_columns`. A new suffix exceeds any on a name or header with the same stem."""
    requested_names = new_columns.withColumn("stem", _casefold("header"))
    existing_names = known_columns.select(TABLE, _casefold("column").alias("stem"))
    used_suffixes = existing_names.union(
        requested_names.select(*existing_names.columns)
    ).select(
        TABLE,
        F.regexp_extract("stem", _NUMERIC_SUFFIX_PATTERN, 1).alias("stem"),
        F.regexp_extract("stem", _NUMERIC_SUFFIX_PATTERN, 2)
        .try_cast("bigint")
        .alias("number"),
    )
    all_names = requested_names.unionByName(
        existing_names.withColumn("taken", F.lit(True)), allowMissingColumns=True
    )
    all_names = all_names.unionByName(used_suffixes.dropna(), allowMissingColumns=True)

    stem_window = Window.partitionBy(TABLE, "stem")
    rank_window = stem_window.orderBy(F.asc_nulls_last("nth"), "header")
    is_available = F.max("taken").over(stem_window).isNull() & ~_is_reserved(layouts)
    has_unsuffixed_name = (is_available & (F.min("nth").over(stem_window) == 1)).cast(
        "int"
    )
    ranked_names = all_names.withColumns(
        {
            "place": F.row_number().over(rank_window) - has_unsuffixed_name,
            "highest": F.greatest(F.max("number").over(stem_window), F.lit(1)),
        }
    )
    suffix = F.coalesce(F.try_add("highest", "place"), F.xxhash64("header", "nth"))
    column_name = F.concat_ws(
        "_", F.make_valid_utf8("header"), F.when(F.col("place") > 0, suffix)
    )
    return ranked_names.dropna(subset=["nth"]).select(
        *_EXTRA_COLUMN_KEYS, column_name.alias("column")
    )


def _casefold(name: str) -> Column:
    return F.lower(F.upper(F.make_valid_utf8(name)))


def _is_reserved(layouts: Mapping[str, TableLayout]) -> Column:
    reserved = {
        f"{table}\n{name.lower()}"
        for table, layout in layouts.items()
        for name in ("", RUN_ID, MONTH, *layout.labels, *layout.labels.values())
    }
    return F.concat_ws("\n", TABLE, "stem").isin(sorted(reserved))
