"""The warehouse build: models, their declared checks and publishing.

Eight models are built from the four raw tables. Four staging models read
only raw tables; three station marts read the station, municipality and
area-code models; the indicators mart reads the indicator, municipality and
area-code models. Twenty-three checks are declared on them.

``build_warehouse`` builds in dependency order: it publishes the staging
models, evaluates their checks, and publishes a mart only when every check on
every model it reads passed; a skipped model's checks are reported as
skipped. Check results are a handful of counts, so deciding what to build
next is a small driver-side step between Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.operators.checks import LATEST_PERIOD, NOT_NULL, UNIQUE, Rule, rules_failures
from celltally.plans import marts, staging
from celltally.plans.raw import RawTables
from celltally.sources import storage
from celltally.sources.sinks import TABLE, VIEW, materialize, qualified, unpublish

STAGE_MUNICIPALITIES = "stage_municipalities"
STAGE_AREA_CODES = "stage_area_codes"
STAGE_STATIONS = "stage_stations"
STAGE_INDICATORS = "stage_indicators"
STATIONS_NATIONAL = "stations_national"
STATIONS_BY_STATE = "stations_by_state"
STATIONS_BY_CITY = "stations_by_city"
INDICATORS_BY_CITY = "indicators_by_city"

STAGING = [STAGE_MUNICIPALITIES, STAGE_AREA_CODES, STAGE_STATIONS, STAGE_INDICATORS]
STATION_MARTS = [STATIONS_NATIONAL, STATIONS_BY_STATE, STATIONS_BY_CITY]
MODELS = STAGING + STATION_MARTS + [INDICATORS_BY_CITY]

# Models each model reads.
INPUTS: dict[str, list[str]] = {
    **{m: [] for m in STAGING},
    **{m: [STAGE_STATIONS, STAGE_MUNICIPALITIES, STAGE_AREA_CODES] for m in STATION_MARTS},
    INDICATORS_BY_CITY: [STAGE_INDICATORS, STAGE_MUNICIPALITIES, STAGE_AREA_CODES],
}

KINDS = {m: (TABLE if m == INDICATORS_BY_CITY else VIEW) for m in MODELS}


def _rules() -> list[Rule]:
    not_null = {
        STAGE_MUNICIPALITIES: ["cod_ibge", "municipio", "cod_uf", "uf"],
        STAGE_AREA_CODES: ["cod_ibge", "cn"],
        STAGE_STATIONS: ["prestadora", "numero_estacao"],
        STAGE_INDICATORS: ["mesdatper", "prestadora", "codigo_ibge"],
        STATIONS_NATIONAL: ["prestadora"],
        STATIONS_BY_STATE: ["uf", "prestadora"],
        STATIONS_BY_CITY: ["cidade", "capital", "prestadora"],
        INDICATORS_BY_CITY: ["mesdatper", "cn", "cidade"],
    }
    rules = [Rule(m, c, NOT_NULL) for m, cols in not_null.items() for c in cols]
    rules += [Rule(STAGE_MUNICIPALITIES, "cod_ibge", UNIQUE), Rule(STAGE_AREA_CODES, "cod_ibge", UNIQUE)]
    rules.append(Rule(INDICATORS_BY_CITY, "mesdatper", LATEST_PERIOD, compared_with=STAGE_INDICATORS))
    return rules


# The 23 declared checks.
RULES: list[Rule] = _rules()

# Models built at the same time.
AT_ONCE = 4

BUILD_SCHEMA = "model string, column_name string, check_name string, status string, failures bigint"


def upstream(model: str) -> set[str]:
    """Every model ``model`` reads, directly or indirectly."""
    seen: set[str] = set()
    todo = list(INPUTS[model])
    while todo:
        m = todo.pop()
        if m not in seen:
            seen.add(m)
            todo.extend(INPUTS[m])
    return seen


@dataclass
class Models:
    """Lazily built models over one snapshot of raw tables.

    Intermediates read by several models (the staged indicators and the
    distinct station base) are checkpointed to the session's checkpoint
    folder on first use, so each is computed once and survives executor
    loss without recomputation from the raw tables.
    """

    raw: RawTables
    reuse: bool = True
    _built: dict[str, DataFrame] = field(default_factory=dict)
    _base: DataFrame | None = None

    def _shared(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.reuse else df

    def station_base(self) -> DataFrame:
        if self._base is None:
            self._base = self._shared(marts.station_base(self.get(STAGE_STATIONS)))
        return self._base

    def get(self, name: str) -> DataFrame:
        if name not in self._built:
            built = self._build(name)
            self._built[name] = self._shared(built) if name == STAGE_INDICATORS else built
        return self._built[name]

    def publish(self, spark: SparkSession, names: Iterable[str], table_root: str) -> dict[str, DataFrame]:
        """Publish models that do not read each other, several at a time: Spark shares
        its cores among them. Models that read them later read the stored rows."""
        names = list(names)
        if set(names) & set(STATION_MARTS):
            self.station_base()  # once for all three

        def store(name: str) -> DataFrame:
            built = self._built[name] if name in self._built else self._build(name)
            return materialize(built, name, KINDS[name], storage.join(table_root, name))

        with ThreadPoolExecutor(AT_ONCE) as pool:
            published = dict(zip(names, pool.map(store, names)))
        self._built.update(published)
        return published

    def _build(self, name: str) -> DataFrame:
        raw = self.raw
        if name == STAGE_MUNICIPALITIES:
            return staging.stage_municipalities(raw.municipalities)
        if name == STAGE_AREA_CODES:
            return staging.stage_area_codes(raw.area_codes)
        if name == STAGE_STATIONS:
            return staging.stage_stations(raw.stations)
        if name == STAGE_INDICATORS:
            return staging.stage_indicators(raw.indicators)
        muni, areas = self.get(STAGE_MUNICIPALITIES), self.get(STAGE_AREA_CODES)
        if name == STATIONS_NATIONAL:
            return marts.stations_national_from(self.station_base(), muni)
        if name == STATIONS_BY_STATE:
            return marts.stations_by_state_from(self.station_base(), muni, areas)
        if name == STATIONS_BY_CITY:
            return marts.stations_by_city_from(self.station_base(), muni, areas)
        if name == INDICATORS_BY_CITY:
            return marts.indicators_by_city(self.get(STAGE_INDICATORS), muni, areas)
        raise KeyError(name)

    def all(self) -> dict[str, DataFrame]:
        return {m: self.get(m) for m in MODELS}


def publish_all(spark: SparkSession, raw: RawTables, table_root: str) -> None:
    """Publish all eight models: seven views, and the indicators mart as a table."""
    models = Models(raw)
    models.publish(spark, STAGING, table_root)
    models.publish(spark, [*STATION_MARTS, INDICATORS_BY_CITY], table_root)


def _all_rows(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_models(spark: SparkSession, raw: RawTables, table_root: str) -> DataFrame:
    """Publish all eight models and report each one's kind and row count read back by name."""
    publish_all(spark, raw, table_root)
    return _all_rows([
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("model"), F.lit(KINDS[name]).alias("kind"), "rows"
        )
        for name in MODELS
    ])


def profile_models(spark: SparkSession, raw: RawTables, table_root: str) -> DataFrame:
    """Publish all eight models, then profile every column of them as another session sees it:
    its place and type, and the model's rows, the column's nulls and its distinct values."""
    publish_all(spark, raw, table_root)
    reader = spark.newSession()
    parts = []
    for name in MODELS:
        table = reader.table(name)
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("rows"), (F.col("rows") - F.col(f"known_{i}")).alias("nulls"), F.col(f"distinct_{i}").alias("distinct_values"),
            )
            for i, f in enumerate(table.schema.fields, start=1)
        ]
        named = table.toDF(*[f"c{i}" for i in range(1, len(columns) + 1)])
        known = [F.count(c).alias(f"known_{i}") for i, c in enumerate(named.columns, start=1)]
        distinct = [F.count_distinct(c).alias(f"distinct_{i}") for i, c in enumerate(named.columns, start=1)]
        counted = named.agg(F.count(F.lit(1)).alias("rows"), *known, *distinct)
        parts.append(counted.select(F.lit(name).alias("model"), F.inline(F.array(*columns))))
    return _all_rows(parts)


def check_suite(models: Mapping[str, DataFrame]) -> DataFrame:
    """Failure counts of all 23 declared checks, one row each."""
    return rules_failures(models, RULES)


def build_warehouse(spark: SparkSession, raw: RawTables, table_root: str) -> DataFrame:
    """Build, check and publish in dependency order, skipping every model
    that reads a model with a failed check; report each check's outcome."""
    models = Models(raw)
    published: dict[str, DataFrame] = {}
    failures: dict[tuple[str, str, str], int | None] = {}

    def evaluate(names: list[str]) -> None:
        rules = [r for r in RULES if r.model in names]
        if not rules:
            return
        for row in rules_failures(published, rules).collect():
            failures[(row.model, row.column_name, row.check_name)] = row.failures

    published.update(models.publish(spark, STAGING, table_root))
    evaluate(STAGING)

    def passed(model: str) -> bool:
        return all(
            failures.get((r.model, r.column_name, r.check_name)) == 0
            for r in RULES
            if r.model == model
        )

    later = [*STATION_MARTS, INDICATORS_BY_CITY]
    sound = [name for name in later if all(passed(m) for m in upstream(name))]
    published.update(models.publish(spark, sound, table_root))
    evaluate(sound)
    for name in later:
        if name not in sound:  # an earlier build may have published it
            spark.catalog.dropTempView(name)
            unpublish(spark, qualified(spark.catalog.currentDatabase(), name))

    rows = []
    for r in RULES:
        key = (r.model, r.column_name, r.check_name)
        if key in failures:
            n = failures[key]
            rows.append((*key, "pass" if n == 0 else "fail", n))
        else:
            rows.append((*key, "skipped", None))
    return spark.createDataFrame(rows, BUILD_SCHEMA)
