"""Job entry points: each reads the source tables of one folder and returns its result.

Every function takes ``(spark, folder)`` and uses the documented defaults: client
20417 (and 20533 where two clients compete), load time 2028-08-10 00:00:00, and the
channels of media 301 and 302 for the reports. Jobs that store tables write to a new
folder under the session's checkpoint folder and return what they stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import assets as A
from airtime.operators import audience as AU
from airtime.operators import claims as C
from airtime.operators import exposure as E
from airtime.operators import hits as H
from airtime.operators import intervals as I
from airtime.operators import overlaps as O
from airtime.operators import published as P
from airtime.operators import quality as Q
from airtime.operators import reports as R
from airtime.operators import sheets as S
from airtime.operators import sweep as W
from airtime.plans.audience_table import AudienceTable
from airtime.plans.full_load import ExposureTables, full_load, refresh_reports, stored_counts
from airtime.plans.incremental import MinuteState
from airtime.plans.nightly import NightlyStore
from airtime.plans.stages import (DEFAULT_CLIENT, DEFAULT_LOADED_AT, OTHER_CLIENT, detections, minute_rows,
                                    minutes_for, report_channels, reports)
from airtime.schemas import MINUTE_COLUMNS
from airtime.session import checkpoint_root, scratch_dir, stored
from airtime.sources.delimited import write_delimited
from airtime.sources.excel import decode_audience_workbooks
from airtime.sources.sliced import SlicedTables
from airtime.sources.tables import Sources

#: Reports made before this time are compared with what is known now.
RESTATED_AFTER = "2028-08-01 00:00:00"


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)



# Detections as delivered --------------------------------------------------------------

def hit_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return H.hit_latest_version(_src(spark, folder).client_hits)


def visible_client_hits(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return H.visible_client_hits(H.hit_latest_version(src.client_hits), src.assets, src.hit_processing_parameters,
                                 DEFAULT_CLIENT)


def hit_lineage(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return H.hit_lineage(H.hit_latest_version(src.client_hits), src.assets, src.hit_processing_parameters,
                         src.media, src.markets, src.regions)


def late_hits(spark: SparkSession, folder: str) -> DataFrame:
    return H.late_hits(H.hit_latest_version(_src(spark, folder).client_hits))


def airing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return E.airing_sessions(H.hit_latest_version(_src(spark, folder).client_hits))


def distinct_assets_approx(spark: SparkSession, folder: str) -> DataFrame:
    return E.distinct_assets_approx(H.hit_latest_version(_src(spark, folder).client_hits))


def detection_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.detection_duration_quantiles(H.hit_latest_version(_src(spark, folder).client_hits))


def peak_concurrent_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: most detections on air at once, and the time with any."""
    return W.peak_concurrent_detections(H.hit_latest_version(_src(spark, folder).client_hits))


# Assets ---------------------------------------------------------------------------------

def asset_metadata_long(spark: SparkSession, folder: str) -> DataFrame:
    return A.asset_metadata_long(_src(spark, folder), DEFAULT_CLIENT)


def pivot_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return A.pivot_metadata(_src(spark, folder))


def approved_assets(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return A.approved_assets(src, A.load_assets(src, DEFAULT_CLIENT, DEFAULT_LOADED_AT))


def asset_metadata_issues(spark: SparkSession, folder: str) -> DataFrame:
    return A.asset_metadata_issues(_src(spark, folder))


# Detections and minutes -------------------------------------------------------------------

def midnight_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return I.midnight_pieces(detections(_src(spark, folder), DEFAULT_CLIENT))


def midnight_crossers(spark: SparkSession, folder: str) -> DataFrame:
    return I.midnight_crossers(detections(_src(spark, folder), DEFAULT_CLIENT))


def expand_to_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return I.expand_to_minutes(detections(_src(spark, folder), DEFAULT_CLIENT))


def map_names(spark: SparkSession, folder: str) -> DataFrame:
    return AU.map_names(_src(spark, folder))


def attach_audience(spark: SparkSession, folder: str) -> DataFrame:
    return minute_rows(_src(spark, folder), DEFAULT_CLIENT)


def drop_boundary_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return O.drop_boundary_minutes(minute_rows(_src(spark, folder), DEFAULT_CLIENT))


def _two_clients(src: Sources) -> DataFrame:
    return minute_rows(src, [DEFAULT_CLIENT, OTHER_CLIENT])


def resolve_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return O.resolve_overlaps(_two_clients(_src(spark, folder)))


def resolve_overlaps_client_scope(spark: SparkSession, folder: str) -> DataFrame:
    return O.resolve_overlaps(_two_clients(_src(spark, folder)), scope="client")


def minute_model_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return minutes_for(_src(spark, folder), DEFAULT_CLIENT, mode="all_days")


def minute_model_exact_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return minutes_for(_src(spark, folder), DEFAULT_CLIENT, exact_seconds=True)


def minute_model_keep_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    return minutes_for(_src(spark, folder), DEFAULT_CLIENT, keep_unmapped=True)


def attach_audience_direct(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return AU.attach_audience_direct(detections(src, DEFAULT_CLIENT), src)


def attach_audience_range(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return AU.attach_audience_range(detections(src, DEFAULT_CLIENT), src)


def resolve_overlaps_by_country(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return O.resolve_overlaps_by_country(AU.attach_audience_range(detections(src, DEFAULT_CLIENT), src))


def attach_audience_filled(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return AU.attach_audience_filled(detections(src, DEFAULT_CLIENT), src)


def _pooled(src: Sources) -> DataFrame:
    """The minutes that the detections of all clients claim, with their seconds on air."""
    return C.claimed_minutes(C.by_hour(C.detection_pieces(stored(detections(src, None), "detections"), src)), src.audience)


def overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return O.overlap_conflicts(_pooled(_src(spark, folder)))


def cross_client_evictions(spark: SparkSession, folder: str) -> DataFrame:
    return O.cross_client_evictions(_pooled(_src(spark, folder)))


def client_share_of_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return O.client_share_of_minutes(O.minute_model(_pooled(_src(spark, folder))))


# Reports and summaries of the minute model ------------------------------------------------

def _reports(src: Sources, all_channels: bool = False) -> DataFrame:
    minutes = minutes_for(src, DEFAULT_CLIENT)
    return reports(minutes, None if all_channels else report_channels(src))


def report_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(_src(spark, folder))


def reports_all_channels(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(_src(spark, folder), all_channels=True)


def _level(spark: SparkSession, folder: str, level: int) -> DataFrame:
    src = _src(spark, folder)
    return R.report_level(R.report_input(minutes_for(src, DEFAULT_CLIENT), report_channels(src)), level)


def report_event(spark: SparkSession, folder: str) -> DataFrame:
    return _level(spark, folder, 3)


def report_discipline(spark: SparkSession, folder: str) -> DataFrame:
    return _level(spark, folder, 2)


def report_sport(spark: SparkSession, folder: str) -> DataFrame:
    return _level(spark, folder, 1)


def report_channel(spark: SparkSession, folder: str) -> DataFrame:
    return _level(spark, folder, 0)


def join_report_labels(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    minutes = R.filter_channels(minutes_for(src, DEFAULT_CLIENT), report_channels(src))
    return R.join_report_labels(minutes, *R.label_bridges(spark))


def label_bridge_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The four report levels under the values of the label bridges, each stored as its own table."""
    src = _src(spark, folder)
    minutes = R.filter_channels(minutes_for(src, DEFAULT_CLIENT), report_channels(src))
    return _store_levels(_by_client(spark, "label-bridges"), R.report_all_levels(R.bridged_labels(minutes, src.report_labels)))


def event_peak_audience(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    found = stored(detections(src, DEFAULT_CLIENT), "detections")
    return E.event_peak_audience(O.minute_model(AU.attach_audience(found, src)), found)


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows of the default client that late and corrected detections changed after the cutoff."""
    src = _src(spark, folder)
    cutoff = F.lit(RESTATED_AFTER).cast("timestamp_ntz")

    def reported(hits: DataFrame) -> DataFrame:
        minutes = minutes_for(src.replace(client_hits=hits), DEFAULT_CLIENT).where(F.col("event_datetime") < cutoff)
        return reports(minutes, report_channels(src))

    return R.report_restatements(reported(src.client_hits.where(F.col("inserted_utc") < cutoff)), reported(src.client_hits))


def live_window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each asset's live source window was on air in each market."""
    return W.live_window_coverage(detections(_src(spark, folder), DEFAULT_CLIENT))


def event_audience_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """The audience during each event against the usual one of its channels at that time of the week."""
    src = _src(spark, folder)
    rows = AU.attach_audience_filled(detections(src, DEFAULT_CLIENT), src.replace(audience=src.audience_history))
    return E.event_audience_uplift(rows, src.audience_history)


def viewer_hours_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """Viewer hours per channel and day as each day's report had them, from the workbooks delivered by then."""
    src = _src(spark, folder)
    found = stored(detections(src, DEFAULT_CLIENT), "detections")
    delivered = S.parse_audience_sheet(decode_audience_workbooks(src.audience_workbooks), "workbook_id")
    names = AU.map_detection_names(found, src).select("client_hit_id", "_aud_t", "_aud_c")
    return P.viewer_hours_as_published(O.minute_model(AU.attach_audience(found, src)), names, delivered.where(S.is_valid_row()),
                                       src.audience_workbooks)


def asset_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return E.asset_exposure(minutes_for(_src(spark, folder), DEFAULT_CLIENT))


def daily_channel_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return E.daily_channel_exposure(minutes_for(_src(spark, folder), DEFAULT_CLIENT))


def audience_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return E.audience_coverage(minutes_for(_src(spark, folder), DEFAULT_CLIENT))


def top_events_by_viewer_hours(spark: SparkSession, folder: str) -> DataFrame:
    levels = _reports(_src(spark, folder), all_channels=True)
    return E.top_events_by_viewer_hours(levels.where(F.col("level") == 3))


# Audits ----------------------------------------------------------------------------------

def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return Q.validate_sources(src, H.hit_latest_version(src.client_hits))


def unmapped_names(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    lineage = H.hit_lineage(H.hit_latest_version(src.client_hits), src.assets, src.hit_processing_parameters,
                            src.media, src.markets, src.regions)
    return Q.unmapped_names(lineage, src)


def audience_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.audience_gaps(_src(spark, folder).audience)


def peak_minute_per_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    return Q.peak_minute_per_channel_day(_src(spark, folder).audience)


def audience_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return Q.audience_median_approx(_src(spark, folder).audience)


# Audience workbooks ----------------------------------------------------------------------

def parse_audience_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return S.parse_audience_sheet(_src(spark, folder).audience_sheet_rows)


def sheet_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = _src(spark, folder).audience_sheet_rows
    winners, bad = S.ingest_audience_sheets(rows)
    return S.sheet_delivery_summary(rows, winners, bad)


# Stored stages and full loads ---------------------------------------------------------------

def _by_client(spark: SparkSession, purpose: str) -> SlicedTables:
    return SlicedTables(spark, scratch_dir(spark, purpose))


def _stored(tables: SlicedTables, table: str, rows: DataFrame, client_id: int) -> DataFrame:
    tables.replace(table, rows, [client_id])
    return tables.read(table).where(F.col("client_id") == F.lit(client_id)).select(*rows.columns)


def _folder_of(spark: SparkSession, purpose: str, folder: str) -> str:
    """The output folder of a job for the tables in ``folder``, the same on every run."""
    return f"{checkpoint_root(spark)}/airtime/{purpose}-{hashlib.sha1(folder.encode()).hexdigest()[:16]}"


def load_hits(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return _stored(_by_client(spark, "load-hits"), "hits_staging", H.load_hits(src, DEFAULT_CLIENT, DEFAULT_LOADED_AT),
                   DEFAULT_CLIENT)


def load_assets(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return _stored(_by_client(spark, "load-assets"), "assets", A.load_assets(src, DEFAULT_CLIENT, DEFAULT_LOADED_AT),
                   DEFAULT_CLIENT)


def enrich_detections(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return _stored(_by_client(spark, "enrich-detections"), "detections", detections(src, DEFAULT_CLIENT),
                   DEFAULT_CLIENT)


def minute_model(spark: SparkSession, folder: str) -> DataFrame:
    """The minute model of the default client, stored alone into an empty minute table.

    The audience is stored by day first, so the model reads only the days of the client's detections.
    """
    src = _src(spark, folder)
    tables, audience = _by_client(spark, "minute-model"), AudienceTable(spark, scratch_dir(spark, "audience"))
    audience.load(src.audience)
    return _stored(tables, "minutes", _client_minutes(src, tables, audience), DEFAULT_CLIENT)


def _client_minutes(src: Sources, tables: SlicedTables, audience: AudienceTable) -> DataFrame:
    """The default client's minutes from its stored detections and the days of the audience that these fall on."""
    found = _stored(tables, "detections", detections(src, DEFAULT_CLIENT), DEFAULT_CLIENT)
    return O.minute_model(AU.attach_audience(found, src.replace(audience=AU.audience_on_days(audience.read(), found))))


def replace_client_rows(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    tables = _by_client(spark, "replace-client")
    minutes = minutes_for(src, DEFAULT_CLIENT)
    tables.replace("minutes", minutes, [DEFAULT_CLIENT])
    tables.replace("minutes", minutes_for(src, OTHER_CLIENT), [OTHER_CLIENT])
    tables.replace("minutes", minutes.limit(0), [DEFAULT_CLIENT])
    return tables.read("minutes").select(*minutes.columns)


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The four report levels of the default client, each stored as its own table."""
    src = _src(spark, folder)
    return _store_levels(_by_client(spark, "build-reports"), reports(minutes_for(src, DEFAULT_CLIENT), report_channels(src)))


def _store_levels(tables: SlicedTables, levels: DataFrame) -> DataFrame:
    levels = levels.checkpoint(eager=True)
    for lv, name in R.LEVEL_NAMES.items():
        tables.replace(name, R.level_rows(levels, lv), [DEFAULT_CLIENT])
    return levels


def full_load_client(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    tables = ExposureTables(spark, scratch_dir(spark, "full-load"))
    full_load(src, tables, DEFAULT_CLIENT, DEFAULT_LOADED_AT, report_channels(src))
    return stored_counts(tables, DEFAULT_CLIENT)


def full_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The full load of one client into the same tables on every run: one that was stopped is started again."""
    src = _src(spark, folder)
    tables = ExposureTables(spark, _folder_of(spark, "full-load", folder))
    full_load(src, tables, DEFAULT_CLIENT, DEFAULT_LOADED_AT, report_channels(src))
    return stored_counts(tables, DEFAULT_CLIENT)


def full_load_all_clients(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    tables = ExposureTables(spark, scratch_dir(spark, "full-load-all"))
    full_load(src, tables, None, DEFAULT_LOADED_AT, report_channels(src))
    return stored_counts(tables, None).where(F.col("rows") > 0)


def ingest_audience_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all workbook rows; the typed rows and the quarantine are stored as tables."""
    winners, bad = S.ingest_audience_sheets(_src(spark, folder).audience_sheet_rows)
    stored(bad, "audience-quarantine")
    return stored(winners.select(*S.INGESTED_COLUMNS), "audience-delivery")


def ingest_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw workbooks; typed rows, unreadable rows and unreadable files are stored as tables."""
    return _ingest_workbooks(_src(spark, folder).audience_workbooks).select(*S.INGESTED_COLUMNS)


def _ingest_workbooks(workbooks: DataFrame) -> DataFrame:
    rows = decode_audience_workbooks(workbooks).checkpoint(eager=True)
    parsed = S.parse_audience_sheet(rows, "workbook_id")
    stored(S.quarantine(parsed), "audience-quarantine")
    stored(rows.where("sheet is null").select("workbook", "workbook_id", "modified_utc"), "workbook-quarantine")
    return stored(S.latest_delivery(parsed.where(S.is_valid_row()), ["workbook_id"], order="workbook_id"), "audience-delivery")


def refresh_reports_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Merge delivered workbooks into the audience, then rebuild the default client's minutes and reports."""
    src = _src(spark, folder)
    tables, audience = _by_client(spark, "nightly"), AudienceTable(spark, scratch_dir(spark, "audience"))
    audience.load(S.normal_audience(src.audience))
    audience.merge(_ingest_workbooks(src.audience_workbooks))
    minutes = _stored(tables, "minutes", _client_minutes(src, tables, audience), DEFAULT_CLIENT)
    return _store_levels(tables, reports(minutes, report_channels(src)))


def reload_and_refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the default client into tables of all clients, then rebuild the reports of all of them.

    The tables start with every client as known at the cutoff. Other clients may lose minutes to the reloaded one.
    """
    src = _src(spark, folder)
    tables = ExposureTables(spark, scratch_dir(spark, "reload"))
    known = src.client_hits.where(F.col("inserted_utc") < F.lit(RESTATED_AFTER).cast("timestamp_ntz"))
    full_load(src.replace(client_hits=known), tables, None, DEFAULT_LOADED_AT, report_channels(src))
    full_load(src, tables, DEFAULT_CLIENT, DEFAULT_LOADED_AT, report_channels(src))
    return refresh_reports(tables, report_channels(src))


def nightly_load_all_clients(spark: SparkSession, folder: str) -> DataFrame:
    """All clients' reports after a night that brings the detections since the cutoff and all delivered workbooks."""
    src = _src(spark, folder)
    store = NightlyStore(spark, scratch_dir(spark, "nightly-all"), report_channels(src))
    early = F.col("inserted_utc") < F.lit(RESTATED_AFTER).cast("timestamp_ntz")
    store.start(src.replace(client_hits=src.client_hits.where(early)))
    store.night(src, src.client_hits.where(~early), _ingest_workbooks(src.audience_workbooks))
    return store.reports()


def incremental_minute_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The default client's minute model as known at the cutoff, brought up to date with what was delivered since."""
    src = _src(spark, folder)
    state = MinuteState(spark, scratch_dir(spark, "minute-refresh"), DEFAULT_CLIENT)
    delivered = F.col("inserted_utc") < F.lit(RESTATED_AFTER).cast("timestamp_ntz")
    state.apply(src, src.client_hits.where(delivered))
    state.apply(src, src.client_hits.where(~delivered))
    return state.minutes()


def upsert_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Merge ingested workbook audience into the stored audience table."""
    src = _src(spark, folder)
    winners, _ = S.ingest_audience_sheets(src.audience_sheet_rows)
    audience = AudienceTable(spark, scratch_dir(spark, "audience"))
    audience.load(S.normal_audience(src.audience))
    audience.merge(stored(winners, "audience-delivery"))
    return audience.read().drop("day")


def copy_sheets_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write Sheet1 of every workbook as quoted delimited text, one folder per workbook; returns the lines."""
    rows = _src(spark, folder).audience_sheet_rows.where(F.col("sheet") == S.DATA_SHEET)
    write_delimited(rows, _folder_of(spark, "sheet-text", folder), columns=S.CELLS, partition_by="workbook")
    return S.sheet_lines(rows)


def export_minutes_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Export the default client's minute model as quoted delimited text."""
    out = _folder_of(spark, "minutes-text", folder)
    write_delimited(minutes_for(_src(spark, folder), DEFAULT_CLIENT), out, columns=MINUTE_COLUMNS)
    return spark.read.text(out).withColumnRenamed("value", "line")


# Estimates -----------------------------------------------------------------------------------

def audience_gap_imputation(spark: SparkSession, folder: str) -> DataFrame:
    from airtime.operators.forecast import impute_audience_gaps

    return impute_audience_gaps(_src(spark, folder).audience)


def audience_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from airtime.operators.forecast import forecast_next_day

    return forecast_next_day(_src(spark, folder).audience)
