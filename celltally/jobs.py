"""Runnable jobs: one per published result.

Every job takes a Spark session and the folder holding the raw Parquet
tables (``municipality_sheet``, ``area_code_history``, ``station_records``,
``indicator_records`` and ``source_archives``) and returns a DataFrame. Jobs
that must write (stored tables, Parquet copies, extracted members) do so
under the session's shared checkpoint folder before returning the result
read back.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally import __version__
from celltally import functions as fn
from celltally.functions.names import name_cleaner
from celltally.operators import checks, headers, relational
from celltally.plans import history, ingest, inference, marts, recovery, reports, staging, warehouse
from celltally.plans.raw import (
    ARCHIVES,
    AREA_CODES,
    DELIVERIES,
    INDICATORS,
    MUNICIPALITIES,
    STATIONS,
    RawTables,
    read_raw,
)
from celltally.plans.workspace import table_folder, work_folder
from celltally.sources import archives as arc
from celltally.sources import storage
from celltally.sources.delimited import (
    STATION_NULL_TOKENS,
    clean_header,
    null_tokens,
    read_members,
)
from celltally.sources.sinks import TABLE, materialize, parquet_sink, table_replace


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables.from_folder(spark, source_dir)


def _distinct_values(df: DataFrame, cols: list[str], alias: str = "raw") -> DataFrame:
    """Distinct values found in any of ``cols`` (null being one value)."""
    parts = [df.select(F.col(c).alias(alias)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.distinct()


# --- scalar functions -------------------------------------------------------


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipality names with and without outer Unicode spaces."""
    raw = read_raw(spark, source_dir, MUNICIPALITIES)
    return raw.select(F.col("nome_municipio").alias("raw"), fn.trim_text("nome_municipio").alias("trimmed"))


def upper_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct operator spelling with its normalised label."""
    values = read_raw(spark, source_dir, STATIONS).select(F.col("empresa_estacao").alias("raw")).distinct()
    return values.select("raw", fn.upper_label("raw").alias("label"))


def replace_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct service label with the mobile service renamed SMP."""
    values = read_raw(spark, source_dir, INDICATORS).select(F.col("servico").alias("raw")).distinct()
    return values.select(
        "raw", fn.replace_text("raw", staging.MOBILE_SERVICE, staging.MOBILE_SERVICE_CODE).alias("replaced")
    )


def parse_decimal_comma(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct indicator value text with its number."""
    values = read_raw(spark, source_dir, INDICATORS).select(F.col("resultado").alias("raw")).distinct()
    return values.select("raw", fn.parse_decimal_comma("raw").alias("value"))


def cast_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area-code table codes cast strictly to 32-bit integers."""
    raw = read_raw(spark, source_dir, AREA_CODES)
    return raw.select(fn.cast_int("co_municipio_ibge").alias("co_municipio_ibge"), fn.cast_int("cn").alias("cn"))


def try_cast_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct count text (measurements or collectors) as an integer."""
    raw = read_raw(spark, source_dir, INDICATORS)
    values = _distinct_values(raw, ["numero_de_medidas", "numero_de_coletores"])
    return values.select("raw", fn.try_cast_int("raw").alias("value"))


def cast_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct station number with its decimal text."""
    values = read_raw(spark, source_dir, STATIONS).select(F.col("numero_estacao").alias("number")).distinct()
    return values.select("number", fn.cast_text("number").alias("text"))


def coalesce_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct month with -1 standing in for a missing one."""
    values = read_raw(spark, source_dir, INDICATORS).select("mes").distinct()
    return values.select("mes", fn.coalesce_default("mes", -1).cast("bigint").alias("mes_or_default"))


def period_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (year, month) pair with its yyyyMM period."""
    values = read_raw(spark, source_dir, INDICATORS).select("ano", "mes").distinct()
    return values.select("ano", "mes", fn.period_key("ano", "mes").alias("mesdatper"))


def parse_date_dmy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct start or end date text with its parsed date."""
    raw = read_raw(spark, source_dir, AREA_CODES)
    values = _distinct_values(raw, ["dt_inicio_vigencia_cn", "dt_fim_vigencia_cn"])
    return values.select("raw", fn.parse_date_dmy("raw").alias("value"))


def least_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest IND4-IND7 measurement and collector counts per wide row."""
    wide = staging.with_sample_sizes(staging.pivot_indicators(read_raw(spark, source_dir, INDICATORS)))
    return wide.select(
        "mesdatper", "ano", "mes", "prestadora", "codigo_ibge", "uf", "municipio",
        "numero_medidas", "numero_coletores",
    )


def flag_in_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipality row with its state-capital flag."""
    muni = staging.stage_municipalities(read_raw(spark, source_dir, MUNICIPALITIES))
    return muni.select("cod_ibge", "municipio", fn.flag_in_list("cod_ibge", fn.CAPITAL_CODES).alias("capital"))


def flag_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw indicator row's measurement count and whether it reaches 109."""
    raw = read_raw(spark, source_dir, INDICATORS)
    medidas = fn.try_cast_int("numero_de_medidas")
    return raw.select("numero_de_medidas", medidas.alias("medidas"), fn.flag_threshold(medidas).alias("flag"))


# --- relational operators ---------------------------------------------------


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw indicator rows of the mobile service's quality indicators."""
    return staging.mobile_quality_rows(read_raw(spark, source_dir, INDICATORS))


def filter_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged station rows that have a generation."""
    return relational.filter_not_null(staging.stage_stations(read_raw(spark, source_dir, STATIONS)), "geracao")


def filter_period_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged indicator rows from the first published period on."""
    ind = staging.stage_indicators(read_raw(spark, source_dir, INDICATORS))
    return relational.filter_period_range(ind, "mesdatper", marts.FIRST_PUBLISHED_PERIOD)


def join_scalar_bound(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged indicator rows up to the input's own latest period."""
    ind = staging.stage_indicators(read_raw(spark, source_dir, INDICATORS))
    return relational.join_scalar_bound(ind, ind, "mesdatper")


def join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged stations with their municipality's geography."""
    raw = _raw(spark, source_dir)
    st = staging.stage_stations(raw.stations).select("codigo_ibge", "prestadora", "numero_estacao", "geracao")
    muni = relational.broadcast_if_bounded(staging.stage_municipalities(raw.municipalities))
    joined = relational.join_inner(st, muni, st["codigo_ibge"] == muni["cod_ibge"])
    return joined.select("codigo_ibge", "prestadora", "numero_estacao", "geracao", "municipio", "cod_uf", "uf")


def join_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged stations with their current area code, when there is one."""
    raw = _raw(spark, source_dir)
    st = staging.stage_stations(raw.stations).select("codigo_ibge", "prestadora", "numero_estacao", "geracao")
    areas = relational.broadcast_if_bounded(staging.stage_area_codes(raw.area_codes))
    joined = relational.join_left(st, areas, st["codigo_ibge"] == areas["cod_ibge"])
    return joined.select("codigo_ibge", "prestadora", "numero_estacao", "geracao", "cn")


def count_distinct_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct station numbers per operator and generation."""
    st = relational.filter_not_null(staging.stage_stations(read_raw(spark, source_dir, STATIONS)), "geracao")
    return relational.count_distinct_by(st, ["prestadora", "geracao"], "numero_estacao", "stations")


def pivot_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per municipality code, distinct stations per operator and generation
    summed into one column per generation."""
    st = relational.filter_not_null(staging.stage_stations(read_raw(spark, source_dir, STATIONS)), "geracao")
    level1 = relational.count_distinct_by(st, ["codigo_ibge", "prestadora", "geracao"], "numero_estacao", "n")
    return relational.pivot_sum(level1, ["codigo_ibge"], "geracao", marts.GENERATIONS, "n")


def pivot_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide indicator rows: eight values and four pairs of counts."""
    wide = staging.pivot_indicators(read_raw(spark, source_dir, INDICATORS))
    return wide.select(
        *staging.INDICATOR_KEYS,
        *staging.INDICATOR_VALUES,
        *[f"ind{n}_medidas" for n in staging.SAMPLED_INDICATORS],
        *[f"ind{n}_coletores" for n in staging.SAMPLED_INDICATORS],
    )


def global_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest period present in the staged indicators."""
    ind = staging.stage_indicators(read_raw(spark, source_dir, INDICATORS))
    return relational.global_max(ind, "mesdatper", "max_mesdatper")


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows held by each raw table."""
    parts = [
        relational.row_count(read_raw(spark, source_dir, name)).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in (MUNICIPALITIES, AREA_CODES, STATIONS, INDICATORS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent area-code assignment per municipality, in force or not."""
    return staging.latest_area_assignment(read_raw(spark, source_dir, AREA_CODES))


def sort_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """The municipal station mart with its presentation position."""
    city = stations_by_city(spark, source_dir)
    return relational.with_position(city, marts.CITY_ORDER + ["cidade"])


def project_exclude(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column layout of the staged stations and where each column comes from."""
    staged = staging.stage_stations(read_raw(spark, source_dir, STATIONS))
    renamed = {"prestadora": "empresa_estacao"}
    rows = [(i + 1, name, renamed.get(name, name)) for i, name in enumerate(staged.columns)]
    return spark.createDataFrame(rows, "position int, column_name string, source_column string")


# --- models -----------------------------------------------------------------


def stage_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_municipalities(read_raw(spark, source_dir, MUNICIPALITIES))


def stage_area_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_area_codes(read_raw(spark, source_dir, AREA_CODES))


def stage_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_stations(read_raw(spark, source_dir, STATIONS))


def stage_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_indicators(read_raw(spark, source_dir, INDICATORS))


def stations_national(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return marts.stations_national(
        staging.stage_stations(raw.stations), staging.stage_municipalities(raw.municipalities)
    )


def stations_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return marts.stations_by_state(
        staging.stage_stations(raw.stations),
        staging.stage_municipalities(raw.municipalities),
        staging.stage_area_codes(raw.area_codes),
    )


def stations_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return marts.stations_by_city(
        staging.stage_stations(raw.stations),
        staging.stage_municipalities(raw.municipalities),
        staging.stage_area_codes(raw.area_codes),
    )


def _indicators_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return marts.indicators_by_city(
        staging.stage_indicators(raw.indicators),
        staging.stage_municipalities(raw.municipalities),
        staging.stage_area_codes(raw.area_codes),
    )


def indicators_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The indicators mart, stored as a table (replaced whole) and read back
    in presentation order."""
    location = table_folder(spark, source_dir, warehouse.INDICATORS_BY_CITY)
    stored = materialize(_indicators_mart(spark, source_dir), warehouse.INDICATORS_BY_CITY, TABLE, location)
    return relational.sort_by(stored, marts.INDICATORS_ORDER)


def publish_station_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three station marts as tables from one snapshot of the
    distinct station base, and report each table's row count read back."""
    models = warehouse.Models(_raw(spark, source_dir))
    parts = []
    for name in warehouse.STATION_MARTS:
        location = table_folder(spark, source_dir, name)
        table = table_replace(models.get(name), name, location)
        parts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all eight models and report kind and row count of each."""
    return warehouse.run_models(spark, _raw(spark, source_dir), table_folder(spark, source_dir))


def profile_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all eight models and profile every column as a later session
    sees it. Indicator records without year and month are left out."""
    raw = _raw(spark, source_dir)
    dated = replace(raw, indicators=raw.indicators.where("ano is not null or mes is not null"))
    return warehouse.profile_models(spark, dated, table_folder(spark, source_dir, "dated"))


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure counts of the 23 declared checks over all models."""
    return warehouse.check_suite(warehouse.Models(_raw(spark, source_dir)).all())


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and publish in dependency order; one row per check."""
    return warehouse.build_warehouse(spark, _raw(spark, source_dir), table_folder(spark, source_dir))


# --- reports ----------------------------------------------------------------


def indicator_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each state's municipalities with a valid indicator sample."""
    raw = _raw(spark, source_dir)
    return reports.indicator_coverage(reports.dated_indicators(raw.indicators), staging.stage_municipalities(raw.municipalities))


def indicators_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median indicators per state, month and operator."""
    raw = _raw(spark, source_dir)
    return reports.indicators_by_state(reports.dated_indicators(raw.indicators), staging.stage_municipalities(raw.municipalities))


def operators_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operators present in every municipality, per generation."""
    raw = _raw(spark, source_dir)
    return reports.operators_by_city(staging.stage_stations(raw.stations), staging.stage_municipalities(raw.municipalities))


def network_and_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station counts beside the latest valid indicators."""
    raw = _raw(spark, source_dir)
    return reports.network_and_quality(
        staging.stage_stations(raw.stations), reports.dated_indicators(raw.indicators),
        staging.stage_municipalities(raw.municipalities),
    )


def station_licensing_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newly licensed stations per month with a running total."""
    return reports.station_licensing_by_month(staging.stage_stations(read_raw(spark, source_dir, STATIONS)))


def nearest_rival_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest station of another operator for every station site."""
    return reports.nearest_rival_station(read_raw(spark, source_dir, STATIONS))


def audit_dropped_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records published or dropped, by reason. Those dropped for faulty data are
    kept in the tables ``quarantine_station_records`` and ``quarantine_indicator_records``."""
    raw = _raw(spark, source_dir)
    parts = []
    for source, records, reasons in (
        (STATIONS, reports.station_reasons(raw.stations, raw.municipalities), reports.STATION_REASONS),
        (INDICATORS, reports.indicator_reasons(raw.indicators, raw.municipalities), reports.INDICATOR_REASONS),
    ):
        name = f"quarantine_{source}"
        table_replace(records.where(F.col("reason").isin(reports.QUARANTINED)), name, table_folder(spark, source_dir, name))
        parts.append(reports.count_reasons(records, source, reasons))
    return parts[0].unionByName(parts[1])


def physical_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations standing close together as one site, with its operators."""
    return reports.physical_sites(read_raw(spark, source_dir, DELIVERIES))


def station_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations added, removed or changed between deliveries of the station file."""
    return history.station_changes(read_raw(spark, source_dir, DELIVERIES))


def area_code_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The area code of each municipality in every published month, beside today's."""
    raw = _raw(spark, source_dir)
    return history.area_code_by_month(raw.indicators, staging.stage_municipalities(raw.municipalities), raw.area_codes)


def recover_municipality_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Right codes for records whose municipality code is missing or unknown. Both kinds of
    records are kept with them in the tables ``recovered_station_records`` and ``recovered_indicator_records``."""
    raw = _raw(spark, source_dir)
    parts = []
    for source, records in ((STATIONS, raw.stations), (INDICATORS, raw.indicators)):
        lost = recovery.lost_records(records, raw.municipalities)
        codes = recovery.recovered_codes(lost, raw.municipalities, raw.area_codes).checkpoint()
        name = f"recovered_{source}"
        table_replace(recovery.with_recovered_codes(records, codes), name, table_folder(spark, source_dir, name))
        parts.append(codes.select(F.lit(source).alias("source"), *recovery.GROUP, "records", "codigo_recuperado"))
    return parts[0].unionByName(parts[1])


# --- checks -----------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged station rows with no operator or no station number."""
    st = staging.stage_stations(read_raw(spark, source_dir, STATIONS))
    return checks.check_not_null(
        st, ["prestadora", "numero_estacao"], ["codigo_ibge", "prestadora", "numero_estacao", "geracao"]
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipality codes listed more than once in the dimension."""
    return checks.check_unique(stage_municipalities(spark, source_dir), "cod_ibge")


def check_latest_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """A row when the published and staged latest periods differ."""
    ind = staging.stage_indicators(read_raw(spark, source_dir, INDICATORS))
    raw = _raw(spark, source_dir)
    mart = marts.indicators_by_city(
        ind, staging.stage_municipalities(raw.municipalities), staging.stage_area_codes(raw.area_codes)
    )
    return checks.check_latest_period(mart, ind, "mesdatper")


def table_replace_area_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``raw.areas_locais`` with the area-code rows; read it back."""
    location = table_folder(spark, source_dir, "raw", "areas_locais")
    return table_replace(read_raw(spark, source_dir, AREA_CODES), "areas_locais", location, database="raw")


# --- sources and ingestion ----------------------------------------------------


def _archives(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, ARCHIVES)


def _landing(spark: SparkSession, source_dir: str, refresh: bool = False) -> ingest.Landing:
    """Ingestion folder keyed by the input folder, the archive listing
    (path, size, time) and the package version, so a changed landing area or
    a new release never reuses stale outputs."""
    files = _archives(spark, source_dir).select(F.xxhash64("path", "length", "modified_at").alias("file")).distinct()
    listing = files.agg(F.count("*"), F.bit_xor("file"), F.sum(F.pmod("file", F.lit(2**31)))).first()
    digest = hashlib.sha1(repr((__version__, tuple(listing))).encode()).hexdigest()[:12]
    return ingest.Landing(work_folder(spark, source_dir, "landing", digest), refresh)


def zip_member_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """The member to read from every source archive."""
    return arc.zip_member_select(_archives(spark, source_dir))


def zip_member_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpack every selected member into a staging folder; the manifest."""
    archives = _archives(spark, source_dir)
    dest = storage.join(_landing(spark, source_dir).root, "extracted", "selected")
    manifest = arc.zip_member_extract(archives, arc.zip_member_select(archives), dest)
    return manifest.select("path", "member", "file_path", "bytes", "crc32")


def _csv_headers(spark: SparkSession, source_dir: str, kinds=None) -> DataFrame:
    archives = _archives(spark, source_dir)
    if kinds is None:
        listing = arc.list_members(archives)
        members = listing.filter(F.lower("member").endswith(".csv")).select("path", "member")
    else:
        members = None
        for kind in kinds:
            part = arc.members_by_kind(archives, kind)
            members = part if members is None else members.unionByName(part)
    return arc.member_headers(archives, members)


def normalize_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CSV header name of every archive, cleaned (no dedup)."""
    clean = F.udf(name_cleaner(), "string", useArrow=True)
    names = _csv_headers(spark, source_dir).select("path", "member", F.posexplode("header").alias("at", "raw_name"))
    return names.select("path", "member", (F.col("at") + 1).alias("position"), "raw_name", clean("raw_name").alias("clean_name"))


def _sheet_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.sheet_headers(ingest.municipality_sheet(_archives(spark, source_dir)))


def dedupe_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header names of both dimension files, cleaned and made unique."""
    both = _csv_headers(spark, source_dir, [arc.AREA_CODES]).unionByName(_sheet_headers(spark, source_dir))
    cells = headers.with_unique_names(both).select("path", "member", F.posexplode(F.arrays_zip("header", "names")).alias("at", "cell"))
    return cells.select(
        "path", "member", (F.col("at") + 1).alias("position"), F.col("cell.header").alias("raw_name"), F.col("cell.names").alias("final_name")
    )


def select_existing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine wanted area-code columns present in the cleaned header."""
    return headers.present_names(_csv_headers(spark, source_dir, [arc.AREA_CODES]), ingest.AREA_COLUMNS)


def rename_reorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Output columns of the municipality sheet and the header name each
    comes from; a missing required column fails the job."""
    checked = headers.missing_names(_sheet_headers(spark, source_dir), ingest.SHEET_REQUIRED)
    sources = {ingest.SHEET_RENAMES.get(c, c): c for c in ingest.SHEET_REQUIRED}
    columns = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(sources[c]).alias("source_name"))
        for i, c in enumerate(ingest.SHEET_COLUMNS)
    ])
    fault = F.raise_error(F.concat(F.lit("municipality sheet lacks columns "), F.array_join("missing", ", ")))
    return checked.select(F.inline(F.when(F.size("missing") == 0, columns).otherwise(fault)))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required municipality-sheet columns missing from its header."""
    return headers.missing_names(_sheet_headers(spark, source_dir), ingest.SHEET_REQUIRED).select(F.explode("missing").alias("missing_column"))


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data rows and kept columns of the area-code member, and whether both
    are above zero."""
    rows, kept = ingest.area_code_rows(spark, _archives(spark, source_dir), _landing(spark, source_dir))
    counted = rows.agg(F.count(F.lit(1)).alias("data_rows"))
    return counted.select(
        "data_rows",
        F.lit(len(kept)).cast("int").alias("kept_columns"),
        ((F.col("data_rows") > 0) & F.lit(len(kept) > 0)).alias("passed"),
    )


def infer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types inferred from all values of every station-file column."""
    archives = _archives(spark, source_dir)
    landing = _landing(spark, source_dir)
    manifest = ingest.unpack(archives, arc.STATIONS, landing)
    text = read_members(spark, manifest)
    if text is None:
        return spark.createDataFrame([], "position int, column_name string, data_type string")
    raw_names = {clean: raw for m in manifest for raw, clean in zip(m["header"], clean_header(m["header"]))}
    return inference.infer_types(null_tokens(text, STATION_NULL_TOKENS), [raw_names[c] for c in text.columns])


def parquet_sink_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw indicator rows as zstd Parquet to a new folder and read
    them back."""
    path = work_folder(spark, source_dir, "parquet_sink", uuid.uuid4().hex)
    parquet_sink(read_raw(spark, source_dir, INDICATORS), path)
    return spark.read.parquet(path)


def ingest_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_indicators(spark, _archives(spark, source_dir), _landing(spark, source_dir))


def ingest_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_stations(spark, _archives(spark, source_dir), _landing(spark, source_dir))


def ingest_area_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_area_codes(spark, _archives(spark, source_dir), _landing(spark, source_dir))


def ingest_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_municipalities(spark, _archives(spark, source_dir), _landing(spark, source_dir))


def collect_sources(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """Load all four raw tables from the archives; rows per raw table. Earlier
    outputs are used again unless ``refresh`` is set."""
    return ingest.collect_sources(spark, _archives(spark, source_dir), _landing(spark, source_dir, refresh))


def collect_and_build(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """Load the archives, then build, check and publish every model over
    the freshly loaded raw tables."""
    collect_sources(spark, source_dir, refresh)
    raw = RawTables.from_catalog(spark, ingest.RAW_TABLES)
    return warehouse.build_warehouse(spark, raw, table_folder(spark, source_dir, "collected"))
