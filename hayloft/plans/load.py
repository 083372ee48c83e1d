"""Feed ingestion into the operational tables. Bad records are quarantined so the rest can load.

Loads are insert-only: rows with new keys are appended and existing rows are never updated.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.concurrency import run_in_dependency_order, run_concurrently
from hayloft.model.operational import TABLES
from hayloft.operators.admission import select_insert_candidates, refusals
from hayloft.operators.constraints import (
    apply_defaults,
    invalid_rows,
    validate,
    with_generated_columns,
)
from hayloft.operators.frames import union_by_name
from hayloft.operators.incremental import prefilter_by_batch_keys, filter_new_keys
from hayloft.scratch import materialize, materialize_with_metrics
from hayloft.sources.csv_files import FILE_KEY, Delivery
from hayloft.sources.quarantine import Quarantine
from hayloft.sources.staging import stage_messages, stage_records
from hayloft.sources.tables import Layer
from hayloft.specs import TableSpec

Tables = Mapping[str, DataFrame]

# Each rejection row is about 100 bytes.
MAX_BROADCAST_REJECTIONS = 500_000

LOAD_AUDIT_SCHEMA = (
    "feed string, records bigint, inserted bigint, skipped bigint, rejected bigint, "
    "rows_after bigint, run_date date"
)
FILE_AUDIT_SCHEMA = (
    "delivered_on date, feed string, file_name string, refusal string, lines bigint, "
    "records bigint, inserted bigint, skipped bigint, rejected bigint, run_date date"
)


def get_quarantine(layer: Layer, spec: TableSpec) -> Quarantine:
    """Return the quarantine that holds a table's rejected records."""
    return Quarantine(layer.spark, f"{layer.root}/quarantine/{spec.name}")


def import_tables(
    layer: Layer, source: Mapping[str, DataFrame], specs: Iterable[TableSpec] = TABLES
) -> None:
    """Seed each table that does not exist yet from typed source data."""

    def seed_table(spec: TableSpec) -> None:
        if not layer[spec.name].exists():
            layer[spec.name].replace(with_generated_columns(source[spec.name], spec))

    run_concurrently(layer.spark, [partial(seed_table, spec) for spec in specs])


@dataclass(frozen=True)
class Batch:
    """A table's validated records and insert candidates, both independent of parent tables."""

    layer: Layer
    spec: TableSpec
    checked: DataFrame
    size: int
    candidates: DataFrame
    turns: Sequence[str]

    @classmethod
    def of_checked(
        cls,
        layer: Layer,
        spec: TableSpec,
        validated: DataFrame,
        size: int,
        turns: Sequence[str] = (),
    ) -> "Batch":
        """Create a batch from `size` validated records. See `admission` for details on `turns`."""
        existing = prefilter_by_batch_keys(
            layer[spec.name].read(), validated, spec.key, size
        )
        candidates = materialize(
            select_insert_candidates(validated, spec, existing, turns)
        )
        return cls(layer, spec, validated, size, candidates, turns)

    @classmethod
    def of_staged(cls, layer: Layer, spec: TableSpec, staged: DataFrame) -> "Batch":
        """Create a batch from staged text rows, parsing and validating them only once."""
        validated, metrics = materialize_with_metrics(
            validate(staged, spec), size=F.count("*")
        )
        return cls.of_checked(layer, spec, validated, metrics["size"])

    def refusals(self, parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Check the candidates against the layer or external `parents`; return the rejections."""
        tables = {self.spec.name: self.layer[self.spec.name].read()}
        for name in self.spec.parent_tables:
            tables[name] = parents[name] if parents else self.layer[name].read()
        return refusals(self.candidates, self.spec, tables, self.size, self.turns)

    def with_raw_text(self, rejections: DataFrame) -> DataFrame:
        """Join rejections back to their full records so that they can be quarantined."""
        return self.checked.drop("reason").join(rejections, "record_id")

    def store(
        self, accepted: DataFrame, rejected: DataFrame, run_date: date
    ) -> DataFrame:
        """Append accepted rows, quarantine rejected records and return the appended rows."""
        inserts = apply_defaults(accepted, self.spec.fields, run_date)
        writes = [
            partial(self.layer[self.spec.name].append, inserts),
            partial(get_quarantine(self.layer, self.spec).add, rejected),
        ]
        return run_concurrently(self.layer.spark, writes)[0]

    def load(
        self, run_date: date, parents: Mapping[str, DataFrame] | None = None
    ) -> "Outcome":
        """Append the candidates that pass, and quarantine the rest with the invalid records."""
        rejections, metrics = materialize_with_metrics(
            self.refusals(parents), size=F.count("*")
        )
        lookup = (
            F.broadcast(rejections)
            if metrics["size"] <= MAX_BROADCAST_REJECTIONS
            else rejections
        )
        to_quarantine = union_by_name(
            [invalid_rows(self.checked), self.with_raw_text(lookup)]
        )
        inserted = self.store(
            filter_new_keys(self.candidates, lookup, ["record_id"]),
            to_quarantine,
            run_date,
        )
        return Outcome(self, inserted, rejections, self.layer[self.spec.name].read())


@dataclass(frozen=True)
class Outcome:
    """The result of loading a batch into its table."""

    batch: Batch
    inserted: DataFrame
    refused: DataFrame
    table_after: DataFrame

    def tallies(self) -> DataFrame:
        """Return a `feed` and `kind` row for each record in each audit category."""
        categories = (
            (self.batch.checked, _validation_status()),
            (self.inserted, F.lit("inserted")),
            (self.refused, F.lit("refused")),
            (self.table_after, F.lit("stored")),
        )
        kinds = union_by_name(df.select(kind.alias("kind")) for df, kind in categories)
        return kinds.withColumn("feed", F.lit(self.batch.spec.name))

    def tallies_by_file(self) -> DataFrame:
        """Like `tallies`, but only for the batch's records, each tagged with its source file."""
        validated = self.batch.checked
        accepted = filter_new_keys(self.batch.candidates, self.refused, ["record_id"])
        statuses = union_by_name(
            df.select("record_id", F.lit(kind).alias("kind"))
            for df, kind in ((accepted, "inserted"), (self.refused, "refused"))
        )
        statuses_by_file = validated.join(statuses, "record_id").select(
            *FILE_KEY, "kind"
        )
        return union_by_name(
            [
                validated.select(*FILE_KEY, _validation_status().alias("kind")),
                statuses_by_file,
            ]
        )


def load_feeds(
    layer: Layer, records: DataFrame, run_date: date, initial: Tables | None = None
) -> DataFrame:
    """Load the raw lines of all eight feeds in dependency order; record and return the audit.

    Tables that do not exist yet are seeded from `initial`, if provided.
    """
    outcomes = _load(layer, partial(stage_records, records), run_date, initial)
    return record_audit(layer, outcomes, run_date)


def load_files(
    layer: Layer, delivery: Delivery, run_date: date, initial: Tables | None = None
) -> DataFrame:
    """Like `load_feeds`, but return a per-file audit that includes rejected files."""
    outcomes = _load(layer, partial(stage_records, delivery.records), run_date, initial)
    record_audit(layer, outcomes, run_date)
    counts = (
        union_by_name(outcome.tallies_by_file() for outcome in outcomes)
        .groupBy(*FILE_KEY)
        .agg(*_build_audit_counts())
    )
    audit = delivery.files.join(counts, FILE_KEY, "left").fillna(0)
    dated_audit = audit.withColumn("run_date", F.lit(run_date))
    return layer.side_table("audit/files", FILE_AUDIT_SCHEMA).append(dated_audit)


def load_messages(
    layer: Layer,
    feeds: Mapping[str, Sequence[DataFrame]],
    run_date: date,
    initial: Tables | None = None,
) -> list[Outcome]:
    """Like `load_feeds`, for rows that are already split into string columns and have a `row_id`.

    Multiple feeds for a table are loaded as one batch. Each may omit columns that have a default.
    """
    staged = {
        name: union_by_name(
            stage_messages(df, layer.specs[name], run_date) for df in sources
        )
        for name, sources in feeds.items()
    }
    specs = [spec for spec in TABLES if spec.name in staged]
    if initial:
        import_tables(layer, initial)
    outcomes = _load(layer, lambda spec: staged[spec.name], run_date, None, specs)
    record_audit(layer, outcomes, run_date)
    return outcomes


def _load(
    layer: Layer,
    stage: Callable[[TableSpec], DataFrame],
    run_date: date,
    initial: Tables | None,
    specs: Sequence[TableSpec] = TABLES,
) -> list[Outcome]:
    def prepare_load(spec: TableSpec) -> Callable[[], Outcome]:
        if initial:
            import_tables(layer, initial, [spec])
        return partial(Batch.of_staged(layer, spec, stage(spec)).load, run_date)

    return run_in_dependency_order(layer.spark, specs, prepare_load)


def record_audit(
    layer: Layer, outcomes: Sequence[Outcome], run_date: date
) -> DataFrame:
    """Store and return the inserted, skipped and rejected record counts for each feed."""
    feed_names = F.lit([outcome.batch.spec.name for outcome in outcomes])
    feeds = layer.spark.range(1, numPartitions=1).select(
        F.explode(feed_names).alias("feed")
    )
    audit = (
        union_by_name([feeds, *(outcome.tallies() for outcome in outcomes)])
        .groupBy("feed")
        .agg(
            *_build_audit_counts(),
            _count_kinds("stored").alias("rows_after"),
            F.lit(run_date).alias("run_date"),
        )
    )
    return layer.side_table("audit/loads", LOAD_AUDIT_SCHEMA).append(audit)


def _build_audit_counts() -> list[Column]:
    return [
        _count_kinds("valid", "invalid").alias("records"),
        _count_kinds("inserted").alias("inserted"),
        (_count_kinds("valid") - _count_kinds("inserted", "refused")).alias("skipped"),
        _count_kinds("invalid", "refused").alias("rejected"),
    ]


def _count_kinds(*kinds: str) -> Column:
    return F.count_if(F.col("kind").isin(*kinds))


def _validation_status() -> Column:
    return F.when(F.col("reason").isNull(), "valid").otherwise("invalid")
