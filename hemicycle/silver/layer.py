"""Build the silver layer and expose its tables to the analytics jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import cache, cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.columns import any_null
from hemicycle.parallel import attempt_each
from hemicycle.silver import entities
from hemicycle.silver.conform import conform, rename_raw_columns
from hemicycle.silver.entities import ENTITIES, Entity
from hemicycle.sources.scratch import materialize
from hemicycle.sources.tables import literal_table, read_raw
from hemicycle.sources.warehouse import SILVER, Warehouse, get_load_id

log = logging.getLogger(__name__)

# Takes an entity name and returns its table.
TableReader = Callable[[str], DataFrame]

_REPORT_SCHEMA = "tabela string, bronze_rows bigint, silver_rows bigint, null_key_rows bigint, status string, reason string"


def _table_property(entity: Entity) -> property:
    return property(
        lambda silver: silver.table(entity.name),
        doc=f"The silver table ``{entity.name}``.",
    )


class Silver:
    """The ten silver tables, each loaded lazily on first access."""

    parties = _table_property(entities.PARTIES)
    members = _table_property(entities.MEMBERS)
    caucuses = _table_property(entities.CAUCUSES)
    memberships = _table_property(entities.MEMBERSHIPS)
    bodies = _table_property(entities.BODIES)
    events = _table_property(entities.EVENTS)
    attendance = _table_property(entities.ATTENDANCE)
    ballots = _table_property(entities.BALLOTS)
    votes = _table_property(entities.VOTES)
    expenses = _table_property(entities.EXPENSES)

    def __init__(
        self,
        reader: TableReader,
        cleans_on_the_fly: bool = False,
        raw: TableReader | None = None,
    ):
        self.table = cache(reader)
        self.cleans_on_the_fly = cleans_on_the_fly
        self._raw = raw

    @classmethod
    def stored(cls, warehouse: Warehouse) -> Silver:
        """Read the silver tables stored in a warehouse. Cleaning runs only once, however many jobs read them."""
        return cls(partial(warehouse.read, SILVER))

    @classmethod
    def over_raw(cls, spark: SparkSession, data_dir: str) -> Silver:
        """Create views that clean a directory of raw tables on the fly, reading only the columns a query uses."""
        raw_reader = cache(partial(read_raw, spark, data_dir))
        return cls(
            lambda name: conform(raw_reader(name), ENTITIES[name]),
            cleans_on_the_fly=True,
            raw=raw_reader,
        )

    def for_sizing(self, entity: Entity) -> DataFrame:
        """Return a plain scan for upper-bound size estimates. Over raw data, rows are uncast and may be duplicated."""
        return (
            rename_raw_columns(self._raw(entity.name), entity)
            if self._raw
            else self.table(entity.name)
        )

    def for_reuse(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` when cleaning on the fly, so that repeated reads don't recompute it."""
        return materialize(df) if self.cleans_on_the_fly else df

    def store_member_labels(self) -> None:
        """Materialize :attr:`member_labels` as one scratch table, so that lookups don't each create a copy."""
        self.member_labels = materialize(self.member_labels)

    @cached_property
    def member_labels(self) -> DataFrame:
        """Each member's id, name, current party and state, used to label results."""
        return self.members.select("id_deputado", "nome", "sigla_partido", "sigla_uf")

    @property
    def caucus_names(self) -> DataFrame:
        """Each caucus's id and name."""
        return self.caucuses.select("id_frente", "nome_frente")


def write_silver_table(
    warehouse: Warehouse, raw: DataFrame, entity: Entity, zone: str = "UTC"
) -> DataFrame:
    """Overwrite one silver table, record its source load id, and return the stored table."""
    return warehouse.write(
        SILVER,
        entity.name,
        conform(raw, entity, zone),
        notes={"source": get_load_id(raw)},
    )


def build_silver(
    warehouse: Warehouse,
    bronze_reader: TableReader,
    selected_entities: Iterable[Entity] = ENTITIES.values(),
    zone: str = "UTC",
    bronze_row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Overwrite the silver tables, validate key uniqueness, and return one status row per entity.

    An entity whose input is ``missing``, or whose build ``failed``, is reported with the reason and doesn't
    stop the others. Inputs listed in ``bronze_row_counts`` aren't counted again.
    """
    entities_by_name = {entity.name: entity for entity in selected_entities}
    known_counts = bronze_row_counts or {}

    def build_table(name: str) -> tuple:
        raw_df = bronze_reader(name)
        silver_df = write_silver_table(warehouse, raw_df, entities_by_name[name], zone)
        input_count = known_counts[name] if name in known_counts else raw_df.count()
        return input_count, *_validate_and_count_keys(silver_df, entities_by_name[name])

    report_rows = []
    for name, future in attempt_each(
        warehouse.spark, build_table, entities_by_name
    ).items():
        if error := future.exception():
            log.warning("silver table %s was not built: %s", name, error)
            report_rows.append(
                (
                    name,
                    None,
                    None,
                    None,
                    "missing" if _is_missing_path_error(error) else "failed",
                    str(error),
                )
            )
        else:
            report_rows.append((name, *future.result(), "built", None))
    return literal_table(warehouse.spark, report_rows, _REPORT_SCHEMA)


def _validate_and_count_keys(silver_df: DataFrame, entity: Entity) -> tuple[int, int]:
    key_counts_df = silver_df.groupBy(*entity.key).count()
    key_count, duplicate_key_count, null_key_count = key_counts_df.agg(
        F.count("*"), F.count_if(F.col("count") > 1), F.count_if(any_null(entity.key))
    ).first()
    if duplicate_key_count:
        raise ValueError(f"{duplicate_key_count} keys are stored more than once")
    return key_count, null_key_count


def _is_missing_path_error(error: BaseException) -> bool:
    is_path_not_found = (
        isinstance(error, AnalysisException)
        and error.getCondition() == "PATH_NOT_FOUND"
    )
    return is_path_not_found or isinstance(error, FileNotFoundError)
