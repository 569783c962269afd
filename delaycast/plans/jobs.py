"""End-to-end jobs over a folder of tables, one per published result.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
that folder, runs its plan and returns the result as a DataFrame.  Jobs that
publish a layer write it under the shared folder (``spark.checkpoint.dir``),
register it in the catalog and return the layer as read back.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.functions.calendar import holiday_calendar as build_calendar, year_span
from delaycast.operators import evaluation as ev
from delaycast.operators import calibration, congestion, layers, live, lookups, profile
from delaycast.operators.recommend import nearby_alternatives as nearby, recommend_alternatives as recommend
from delaycast.operators.reliability import track_record
from delaycast.operators.scoring import predictions_long as to_long, predictions_wide as to_wide, scored_wide
from delaycast.plans import reports
from delaycast.schemas import (FEED_SCHEMA, FLIGHT_KEY, RAW_FLIGHT_SCHEMA, REQUIRED_FEATURES,
                               SILVER_SCHEMA, WIDE_COLUMNS)
from delaycast.session import lasting_path, table_path, use_utc, work_path
from delaycast.sources import deliveries, files, runs

DEFAULT_AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)
STORED_SCORES = "stored-scores"  # the run of predictions made from the table of scores


def _read(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    use_utc(spark)
    return files.read_source(spark, table_path(tables_dir, name), schema=schema, fmt="parquet")


def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historical flight file under its fixed 32-column schema."""
    return _read(spark, tables_dir, "flight_records", RAW_FLIGHT_SCHEMA)


def silver_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.build_silver(raw_flights(spark, tables_dir))


def _publish(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    path = work_path(spark, name)
    files.write_layer(df, path, partition_by=partition_by)
    files.register_table(spark, name, path)
    back = spark.read.parquet(path)
    return back.select(*df.columns)


# --- history layers -------------------------------------------------------------------------

def bronze_ingest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw flights stamped with the ingest time, written and registered as the Bronze layer."""
    bronze = layers.bronze_ingest(raw_flights(spark, tables_dir), as_of)
    return _publish(spark, bronze, "bronze_flights")


def load_flight_texts(spark: SparkSession, folders: dict[str, str], table: str) -> DataFrame:
    """Load monthly deliveries (a folder for csv, one for json) into the lasting Bronze table ``table``; returns all it holds.

    Records that do not fit the 32 columns go to ``table``-quarantine.
    """
    use_utc(spark)
    for fmt, folder in folders.items():
        deliveries.load_deliveries(deliveries.read_deliveries(spark, folder, fmt, RAW_FLIGHT_SCHEMA), table, f"{table}-quarantine")
    return runs.read_runs(spark, table).select(*RAW_FLIGHT_SCHEMA.names, F.col("delivery").cast("string"))


def text_matrices(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Training matrices of any width from text, by split; their report is published as ``matrix_report``."""
    matrices = [deliveries.read_training_matrix(spark, folder).select(F.lit(split).alias("split"), "features", "label") for split, folder in folders.items()]
    rows = reduce(DataFrame.unionByName, matrices)
    _publish(spark, deliveries.matrix_report(rows), "matrix_report")
    return rows


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23-column Silver layer, partitioned by year so later jobs can prune."""
    return _publish(spark, silver_frame(spark, tables_dir), "silver_flights", partition_by=["flight_year"])


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday flags for every date of the history's years, one year of margin each side."""
    span = year_span(raw_flights(spark, tables_dir), "FL_DATE") or (1970, 1970)
    return build_calendar(spark, span[0] - 1, span[1] + 1)


def gold_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled Gold rows of both phases, written per phase."""
    gold = layers.gold_rows(silver_frame(spark, tables_dir))
    return _publish(spark, gold, "gold_training_rows", partition_by=["phase"])


def route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-route means over Silver rows; calendar features are not needed for them."""
    return layers.route_stats(layers.silver_core(raw_flights(spark, tables_dir)))


# --- live flights ---------------------------------------------------------------------------

def history_lookups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Route means and airline names of the flight history, from sums that are kept over sessions."""
    use_utc(spark)
    return lookups.history_lookups(spark, table_path(tables_dir, "flight_records"), RAW_FLIGHT_SCHEMA, lasting_path(spark, tables_dir, "history_sums"))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "feed_responses", FEED_SCHEMA)


def live_silver_frame(spark: SparkSession, tables_dir: str, feed_df: DataFrame | None = None) -> DataFrame:
    routes, names = history_lookups(spark, tables_dir)
    return live.feed_to_silver(spark, feed(spark, tables_dir) if feed_df is None else feed_df, routes, names)


def airline_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live airline code with the name history gives it, else the code."""
    codes = live.feed_airline_codes(live.feed_flights(feed(spark, tables_dir))).distinct()
    joined = codes.join(history_lookups(spark, tables_dir)[1], "airline_code", "left")
    return joined.select("airline_code", F.coalesce("history_name", "airline_code").alias("airline_name"),
                         F.col("history_name").isNotNull().alias("from_history"))


def live_feed_to_silver(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flattened, validated live Silver rows appended to the live lookups table with audit columns."""
    silver = live_silver_frame(spark, tables_dir)
    passed, _ = profile.schema_passes(silver, SILVER_SCHEMA)
    stamped = files.stamp_audit(silver, as_of, "api", passed)
    return runs.append_run(stamped, lasting_path(spark, tables_dir, "live_lookups_silver"), f"api-{as_of:%Y%m%dT%H%M%S}")


def live_gold_rows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Both phases of live Gold, unknown outcomes kept with a NULL label, appended with audit columns."""
    silver = live_silver_frame(spark, tables_dir)
    gold = live.live_gold(silver)
    ready = profile.feature_readiness(live.gold_before_defaults(silver), REQUIRED_FEATURES)
    all_present = ready.agg(F.bool_and("present")).first()[0]
    stamped = files.stamp_audit(gold, as_of, "api", bool(all_present))
    path = lasting_path(spark, tables_dir, "live_lookups_gold")
    return runs.append_run(stamped, path, f"api-{as_of:%Y%m%dT%H%M%S}").select(*gold.columns)


def feature_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.feature_readiness(live.gold_before_defaults(live_silver_frame(spark, tables_dir)), REQUIRED_FEATURES)


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per live layer of one run and each layer's validation status, counted while the Gold layer is written."""
    feed_df = feed(spark, tables_dir)
    calendar = live.feed_calendar(spark, feed_df)
    seen = {layer: Observation(f"{layer}_rows") for layer in ("raw", "silver", "gold")}
    count = F.count(F.lit(1)).alias("n")
    flights = live.feed_flights(feed_df).observe(seen["raw"], count)
    silver = live.flights_to_silver(spark, flights, *history_lookups(spark, tables_dir), calendar).observe(seen["silver"], count)
    gold = live.live_gold(silver).where(F.col("phase") == "in_flight").observe(seen["gold"], count)
    files.write_layer(gold, work_path(spark, "live_gold"))
    silver_ok, _ = profile.schema_passes(silver, SILVER_SCHEMA)
    passed = {"raw": True, "silver": silver_ok, "gold": set(REQUIRED_FEATURES) <= set(live.gold_before_defaults(silver).columns)}
    return spark.createDataFrame([(layer, int(o.get["n"]), passed[layer]) for layer, o in seen.items()],
                                 "layer string, n_rows bigint, passed boolean")


def manual_requests_to_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes, names = history_lookups(spark, tables_dir)
    return live.manual_flights(_read(spark, tables_dir, "flight_requests"), routes, names)


def request_lookup_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.match_requests(_read(spark, tables_dir, "flight_requests"), live.feed_flights(feed(spark, tables_dir)))


def feed_filter(spark: SparkSession, tables_dir: str, airline="NV", origin="HBF", dest=None, limit=100) -> DataFrame:
    return live.filter_feed(live.feed_flights(feed(spark, tables_dir)), airline, origin, dest, limit)


# --- profiles of the raw file, Silver and the training matrix --------------------------------

def missing_profile(spark, tables_dir):
    return profile.missing_profile(raw_flights(spark, tables_dir))


def table_overview(spark, tables_dir):
    return profile.table_overview(raw_flights(spark, tables_dir))


def pandemic_year_impact(spark, tables_dir, year=2020):
    return profile.year_impact(raw_flights(spark, tables_dir), year)


def calendar_shares(spark, tables_dir):
    return profile.calendar_shares(silver_frame(spark, tables_dir))


def label_distribution(spark, tables_dir):
    return profile.label_distribution(silver_frame(spark, tables_dir))


def delay_rate(spark, tables_dir):
    return profile.delay_rate(raw_flights(spark, tables_dir))


def airline_counts(spark, tables_dir):
    return profile.airline_counts(raw_flights(spark, tables_dir))


def top_destinations(spark, tables_dir, k=20):
    return profile.top_destinations(raw_flights(spark, tables_dir), k)


def sample_rows(spark, tables_dir, n=50000, seed=42):
    return profile.sample_rows(raw_flights(spark, tables_dir), n, seed)


def delay_histogram(spark, tables_dir):
    return profile.delay_histogram(raw_flights(spark, tables_dir))


def delay_density(spark, tables_dir):
    return profile.delay_density(raw_flights(spark, tables_dir))


def monthly_delay(spark, tables_dir):
    return profile.monthly_delay(raw_flights(spark, tables_dir))


def correlation_matrix(spark, tables_dir):
    return profile.correlation_matrix(raw_flights(spark, tables_dir))


def matrix_profile(spark, tables_dir):
    return profile.matrix_profile(_read(spark, tables_dir, "delay_matrix"))


def schema_gate(spark, tables_dir):
    """The raw table as it is stored, checked against the 32-column contract."""
    return profile.schema_report(_read(spark, tables_dir, "flight_records"), RAW_FLIGHT_SCHEMA)


# --- stored scores: predictions, recommendations, reports, evaluation ------------------------

def scores(spark, tables_dir) -> DataFrame:
    return _read(spark, tables_dir, "flight_scores")


def latest_scored_at(df: DataFrame):
    """The greatest ``scored_at``: the default clock of the reports."""
    return df.agg(F.max("scored_at")).first()[0]


def wide(spark, tables_dir) -> DataFrame:
    return to_wide(scores(spark, tables_dir))


def long(spark, tables_dir) -> DataFrame:
    return to_long(scores(spark, tables_dir))


def predictions_wide(spark, tables_dir):
    """Wide predictions of the stored scores, appended to the wide predictions table."""
    return runs.append_run(wide(spark, tables_dir), lasting_path(spark, tables_dir, "predictions_wide"), STORED_SCORES)


def settled_predictions(spark, tables_dir) -> DataFrame:
    """The wide predictions of all runs, with the outcomes that later responses have revealed.

    Outcomes are a table of their own, so no run that writes its predictions
    again can undo them.
    """
    from delaycast.functions import risk
    nothing = T.StructType([*to_wide(scores(spark, tables_dir)).schema.fields, T.StructField("run", T.StringType())])
    stored = runs.read_runs(spark, lasting_path(spark, tables_dir, "predictions_wide"), nothing)
    outcomes = runs.read_runs(spark, lasting_path(spark, tables_dir, "flight_outcomes"), live.OUTCOMES).drop("run")
    label = F.coalesce("label", risk.delay_label(F.col("feed_delay")))
    return stored.join(outcomes, FLIGHT_KEY, "left").withColumns({"label": label, "actual_delayed": risk.actual_delayed(label)}).select(*stored.columns)


def predictions_long(spark, tables_dir):
    """Long predictions, appended to their own table (apart from the wide one)."""
    return runs.append_run(long(spark, tables_dir), lasting_path(spark, tables_dir, "predictions_long"), STORED_SCORES)


def recommendations(spark, tables_dir, min_gain=10.0, k=5, as_of=None) -> DataFrame:
    s = scores(spark, tables_dir)
    return recommend(to_wide(s), as_of or latest_scored_at(s), min_gain, k)


def recommend_alternatives(spark, tables_dir, min_gain=10.0, k=5, as_of=None):
    """Recommendations for the stored scores, appended to the recommendations table."""
    as_of = _as_of(spark, tables_dir, as_of)
    if as_of is None:  # no scores, no run
        return recommendations(spark, tables_dir, min_gain, k)
    path = lasting_path(spark, tables_dir, "recommendations")
    return runs.append_run(recommendations(spark, tables_dir, min_gain, k, as_of), path, f"scores-{as_of:%Y%m%dT%H%M%S}")


def nearby_alternatives(spark, tables_dir, window_hours=3, min_gain=10.0, k=5):
    """Lower-risk flights that leave within a few hours of each High-risk flight."""
    return nearby(wide(spark, tables_dir), window_hours, min_gain, k)


def _as_of(spark, tables_dir, as_of):
    return as_of or latest_scored_at(scores(spark, tables_dir))


def overview(spark, tables_dir, as_of=None):
    return reports.overview(wide(spark, tables_dir), _as_of(spark, tables_dir, as_of))


def high_risk_in_flight(spark, tables_dir):
    return reports.high_risk_in_flight(wide(spark, tables_dir))


def high_risk_pre_departure(spark, tables_dir, as_of=None):
    return reports.high_risk_pre_departure(wide(spark, tables_dir), _as_of(spark, tables_dir, as_of))


def airline_ranking(spark, tables_dir):
    return reports.airline_ranking(wide(spark, tables_dir))


def airline_risk_counts(spark, tables_dir):
    return reports.airline_risk_counts(wide(spark, tables_dir))


def top_routes(spark, tables_dir):
    return reports.top_routes(wide(spark, tables_dir))


def route_heatmap(spark, tables_dir):
    return reports.route_heatmap(wide(spark, tables_dir))


def daily_trend(spark, tables_dir, as_of=None):
    return reports.daily_trend(wide(spark, tables_dir), _as_of(spark, tables_dir, as_of))


def hourly_pattern(spark, tables_dir):
    return reports.hourly_pattern(wide(spark, tables_dir))


def phase_comparison(spark, tables_dir):
    return reports.phase_comparison(wide(spark, tables_dir))


def risk_vs_actual(spark, tables_dir):
    return reports.risk_vs_actual(wide(spark, tables_dir))


def departure_delay_impact(spark, tables_dir):
    return reports.departure_delay_impact(wide(spark, tables_dir))


def risk_distribution(spark, tables_dir):
    return reports.risk_distribution(wide(spark, tables_dir))


def airline_risk_stack(spark, tables_dir):
    return reports.airline_risk_stack(wide(spark, tables_dir))


def flight_lookup(spark, tables_dir, airline_code=None, fl_number=None):
    w = wide(spark, tables_dir)
    if airline_code is None or fl_number is None:
        airline_code, fl_number = reports.busiest_flight(w)
    return reports.flight_lookup(w, airline_code, fl_number)


def recent_predictions(spark, tables_dir, as_of=None):
    return reports.recent_predictions(wide(spark, tables_dir), _as_of(spark, tables_dir, as_of))


def recent_by_risk(spark, tables_dir, as_of=None):
    return reports.recent_by_risk(wide(spark, tables_dir), _as_of(spark, tables_dir, as_of))


def model_agreement(spark, tables_dir):
    return reports.model_agreement(wide(spark, tables_dir))


def model_disagreement(spark, tables_dir, gap=15.0):
    return reports.model_disagreement(wide(spark, tables_dir), gap)


def model_spread(spark, tables_dir):
    return reports.model_spread(wide(spark, tables_dir))


def top_alternatives(spark, tables_dir):
    return reports.top_alternatives(recommendations(spark, tables_dir))


def alternatives_by_route(spark, tables_dir):
    return reports.alternatives_by_route(recommendations(spark, tables_dir))


def best_alternative_airlines(spark, tables_dir):
    return reports.best_alternative_airlines(recommendations(spark, tables_dir))


def flights_without_alternatives(spark, tables_dir):
    return reports.flights_without_alternatives(wide(spark, tables_dir), recommendations(spark, tables_dir))


def recommendation_details(spark, tables_dir, as_of=None):
    as_of = _as_of(spark, tables_dir, as_of)
    return reports.recommendation_details(recommendations(spark, tables_dir, as_of=as_of), as_of)


def flight_status(spark, tables_dir):
    return reports.flight_status(wide(spark, tables_dir), recommendations(spark, tables_dir))


def recommendation_summary(spark, tables_dir):
    return reports.recommendation_summary(recommendations(spark, tables_dir))


def batch_risk_summary(spark, tables_dir):
    return reports.batch_risk_summary(wide(spark, tables_dir))


def top_routes_pre_departure(spark, tables_dir):
    return reports.top_routes_pre_departure(wide(spark, tables_dir))


def airline_mean_risk(spark, tables_dir):
    return reports.airline_mean_risk(wide(spark, tables_dir))


def high_risk_breakdown(spark, tables_dir):
    return reports.high_risk_breakdown(wide(spark, tables_dir))


def latest_predictions(spark, tables_dir):
    return reports.latest_predictions(long(spark, tables_dir))


def airline_summary(spark, tables_dir):
    return reports.airline_summary(long(spark, tables_dir))


def route_summary(spark, tables_dir):
    return reports.route_summary(long(spark, tables_dir))


def risk_by_phase(spark, tables_dir):
    return reports.risk_by_phase(long(spark, tables_dir))


def phase_shift(spark, tables_dir):
    return reports.phase_shift(long(spark, tables_dir))


def prediction_summary(spark, tables_dir):
    return reports.prediction_summary(long(spark, tables_dir))


def _stored_model_scores(spark, tables_dir) -> DataFrame:
    return ev.stack_models(scored_wide(scores(spark, tables_dir)))


def classification_metrics(spark, tables_dir):
    return ev.classification_metrics(_stored_model_scores(spark, tables_dir))


def roc_auc(spark, tables_dir):
    return ev.roc_auc(_stored_model_scores(spark, tables_dir))


def roc_curve(spark, tables_dir):
    return ev.roc_curve(_stored_model_scores(spark, tables_dir))


def confusion_matrix(spark, tables_dir):
    return ev.confusion_matrix(_stored_model_scores(spark, tables_dir))


def model_leaderboard(spark, tables_dir):
    return ev.leaderboard(_stored_model_scores(spark, tables_dir))


# --- features, training and scoring ----------------------------------------------------------

def _gold_in_flight(spark, tables_dir) -> DataFrame:
    return layers.gold_rows(silver_frame(spark, tables_dir)).where(F.col("phase") == "in_flight")


def gold_feature_vectors(spark, tables_dir):
    """Standardised in-flight feature vectors; the layout (names, categories, moments) is stored beside them."""
    from delaycast.operators import features as fx
    gold = _gold_in_flight(spark, tables_dir)
    encoder = fx.fit_encoder(gold)
    root = work_path(spark, "gold_feature_vectors")
    encoder.write().overwrite().save(f"{root}/encoder")
    layout = spark.createDataFrame(fx.layout_rows(encoder), "slot int, slot_name string, mean double, std double")
    files.write_layer(layout, f"{root}/layout")
    vectors = fx.as_array(fx.encode(encoder, gold).select("features", "label"))
    files.write_layer(vectors, f"{root}/vectors")
    return spark.read.parquet(f"{root}/vectors").select("features", "label")


def train_test_split(spark, tables_dir, test_ratio=0.2, seed=42):
    from delaycast.operators import features as fx
    return fx.with_split(_gold_in_flight(spark, tables_dir), test_ratio, seed)


def _fingerprint(df: DataFrame) -> str:
    """Tells whether a table has changed, whatever the order and files of its rows."""
    hashed = F.xxhash64(*df.columns)
    n, a, b = df.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed.cast("decimal(38,0)"))).first()
    return f"{n}-{(a or 0) & (1 << 64) - 1:016x}-{int(b or 0) & (1 << 64) - 1:016x}"


def experiment_bundle(spark, tables_dir, **settings):
    """The stored bundle and run table for the flight history as it is now and the given settings of the search.

    It is trained on first use and lasts over sessions, as does the table of all
    runs, ``experiment_runs``.
    """
    from delaycast.operators.training import Bundle, run_experiments
    chosen = "".join(f"-{name}{value}" for name, value in sorted(settings.items()))
    run = _fingerprint(raw_flights(spark, tables_dir)) + chosen
    history = lasting_path(spark, tables_dir, "experiment_runs")
    path = lasting_path(spark, tables_dir, f"bundles/{run}")
    if run not in runs.valid_runs(spark, history):  # the run is listed last, so its bundle is whole
        bundle, table = run_experiments(_gold_in_flight(spark, tables_dir), **settings)
        bundle.save(spark, path)
        runs.append_run(table, history, run)
    table = runs.read_runs(spark, history).where(F.col("run") == run).drop("run")
    return Bundle.load(spark, path), table


def experiment_run(spark, tables_dir):
    """Tune and evaluate rf and gbt for both phases; each state of the history has one run in the run history."""
    return experiment_bundle(spark, tables_dir)[1]


def _ranked_names(slots, ranking, k):
    out, total = [], 0.0
    for rank, (slot, imp) in enumerate(ranking[:k], start=1):
        total += imp
        out.append((rank, int(slot), slots[slot], float(imp), float(total)))
    return out


def feature_ranking(spark, tables_dir, k=40):
    """Top-k encoded slots by a fixed forest's importance, with the share of importance kept."""
    from delaycast.operators import features as fx
    from delaycast.operators.training import encoded_rows, rank_slots, split_rows
    rows = split_rows(_gold_in_flight(spark, tables_dir))
    train = rows.where(F.col("split") == "train")
    encoder = fx.fit_encoder(train, with_mean=False)
    slots, ranking = fx.slot_names(encoder), rank_slots(encoded_rows(encoder, train))
    rows.unpersist()
    return spark.createDataFrame(_ranked_names(slots, ranking, k),
                                 "rank int, slot int, slot_name string, importance double, cumulative_share double")


def feature_importance(spark, tables_dir, k=20, model="rf:in_flight"):
    """The k most important named slots of a stored model (names from the stored layout)."""
    bundle, _ = experiment_bundle(spark, tables_dir)
    names = bundle.selected_names(model.split(":")[1])
    imp = bundle.models[model].featureImportances.toArray()
    ranked = sorted(((i, float(v)) for i, v in enumerate(imp)), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(r, names[i], v) for r, (i, v) in enumerate(ranked, start=1)],
                                 "rank int, slot_name string, importance double")


def score_gold(bundle, gold_in_flight: DataFrame, as_of, batch_id: int, keep: tuple = ()) -> DataFrame:
    """Stored-score rows (as the scores table holds them) for live in-flight Gold rows, with the columns of ``keep``."""
    scored = bundle.score(gold_in_flight)
    return scored.select(
        F.lit(batch_id).cast("long").alias("batch_id"), F.lit(as_of).cast("timestamp").alias("scored_at"),
        "airline_name", "airline_code", "fl_number", "origin_airport_code", "destination_airport_code",
        "flight_date", "crs_dep_time", "dep_delay", "crs_elapsed_time", "distance",
        F.when(F.col("label") == 1.0, 15.0).when(F.col("label") == 0.0, 0.0).alias("arrival_delay"),
        "rf_pre", "gbt_pre", "rf_in", "gbt_in", *keep)


def score_live_flights(spark, tables_dir, as_of=DEFAULT_AS_OF, batch_id=None):
    """Score live flights with the stored bundle; append predictions and the batch's recommendations."""
    bundle, _ = experiment_bundle(spark, tables_dir)
    gold = live.live_gold(live_silver_frame(spark, tables_dir)).where(F.col("phase") == "in_flight")
    batch = int(batch_id if batch_id is not None else as_of.timestamp())
    w = to_wide(score_gold(bundle, gold, as_of, batch), dedupe=False)
    preds = runs.append_run(w, lasting_path(spark, tables_dir, "predictions_wide"), f"live-{batch}")
    runs.append_run(recommend(preds, as_of), lasting_path(spark, tables_dir, "recommendations"), f"live-{batch}")
    return preds


def _matrix(spark, tables_dir):
    return _read(spark, tables_dir, "delay_matrix")


def class_weights(spark, tables_dir):
    from delaycast.operators import features as fx
    train = _matrix(spark, tables_dir).where(F.col("split") == "train")
    return fx.balanced_weights(train, label="target").select("row_id", "target", "weight")


def grid_search_tree(spark, tables_dir):
    from delaycast.operators import training
    rows, _ = training.valid_labels(_matrix(spark, tables_dir))
    return training.grid_search_tree(rows.where(F.col("split") == "train"))


def missing_tolerant_model(spark, tables_dir):
    from delaycast.operators import training
    m, _ = training.valid_labels(_matrix(spark, tables_dir))
    train, test = m.where(F.col("split") == "train"), m.where(F.col("split") == "test")
    _, scored = training.missing_tolerant_model(train, test)
    metrics = ev.summary_metrics(scored).join(ev.roc_auc(scored).select("model", "auc"), "model")
    n_train, n_test = train.count(), test.count()
    return metrics.select(F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test"),
                          F.col("auc").alias("test_auc"), "accuracy", "precision_1", "recall_1", "f1_1", "weighted_f1")


def matrix_models(spark, tables_dir):
    """Fill gaps from the train rows, gate the matrix, then train and compare three models.

    Values that are missing even so (a target, or a feature without any value)
    fail the job before it trains; the error holds the counts.  Models, confusion
    counts, ROC points and importances are saved together with the comparison.
    """
    from delaycast.operators import training
    m = _matrix(spark, tables_dir)
    root = work_path(spark, "matrix_models")
    train, test = training.fill_missing(m.where(F.col("split") == "train"), m.where(F.col("split") == "test"))
    gate = profile.matrix_profile(train.unionByName(test)).collect()
    if not all(r.passed for r in gate):
        raise training.MatrixGateError(gate)
    out = training.matrix_models(train, test)
    scored = out["scored"].persist()
    for name, model in out["models"].items():
        model.write().overwrite().save(f"{root}/models/{name}")
    files.write_layer(ev.confusion_matrix(scored), f"{root}/confusion")
    files.write_layer(ev.roc_curve(scored), f"{root}/roc")
    imp = [(name, r, i, float(v)) for name, model in out["models"].items()
           for r, (i, v) in enumerate(sorted(enumerate(model.featureImportances.toArray()),
                                             key=lambda t: (-t[1], t[0]))[:20], start=1)]
    files.write_layer(spark.createDataFrame(imp, "model string, rank int, slot int, importance double"), f"{root}/importances")
    result = ev.summary_metrics(scored).join(ev.roc_auc(scored).select("model", F.col("auc").alias("test_auc")), "model")
    files.write_layer(result, f"{root}/results")
    return spark.read.parquet(f"{root}/results").select(
        "model", "test_auc", "accuracy", "precision_1", "recall_1", "f1_1", "weighted_f1")


# --- streaming ------------------------------------------------------------------------------

def feed_stream_to_silver(spark, tables_dir, max_files_per_trigger=None):
    """Stream the landed responses into live Silver, restartable from its checkpoint."""
    from delaycast.streaming.feed_stream import read_stream_output, stream_feed_to_silver
    routes, names = history_lookups(spark, tables_dir)
    root = lasting_path(spark, tables_dir, "feed_stream")
    stream_feed_to_silver(spark, table_path(tables_dir, "feed_responses"), routes, names, f"{root}/silver",
                          f"{root}/checkpoint", max_files_per_trigger)
    return read_stream_output(spark, f"{root}/silver")


def stream_score_feed(spark, tables_dir, max_files_per_trigger=None):
    """Score landed responses as a stream with the stored bundle; predictions of every micro-batch."""
    from delaycast.streaming.score_stream import stored_predictions, stream_score_feed as run
    bundle, _ = experiment_bundle(spark, tables_dir)
    routes, names = history_lookups(spark, tables_dir)
    root = lasting_path(spark, tables_dir, "score_stream")
    run(spark, table_path(tables_dir, "feed_responses"), bundle, routes, names, f"{root}/predictions",
        f"{root}/recommendations", f"{root}/checkpoint", score_gold, max_files_per_trigger)
    if not files.path_exists(spark, f"{root}/predictions"):
        return to_wide(scores(spark, tables_dir)).limit(0)
    return stored_predictions(spark, f"{root}/predictions")


def route_day_delay_outlook(spark, tables_dir):
    """Route-days ranked by how much they need rebooking capacity."""
    return reports.route_day_delay_outlook(wide(spark, tables_dir))


def delay_cause_breakdown(spark, tables_dir):
    """What makes each airline late, over the whole flight history."""
    return profile.delay_cause_breakdown(raw_flights(spark, tables_dir))


def flight_track_record(spark, tables_dir):
    """How reliable each scheduled flight has been over the whole history."""
    return track_record(raw_flights(spark, tables_dir))


def recent_airport_delays(spark, tables_dir):
    """How late each flight's origin was running in the two hours before it was due to leave."""
    return congestion.recent_airport_delays(raw_flights(spark, tables_dir))


def calibrated_predictions(spark, tables_dir):
    """Stored delay probabilities corrected to how often such flights were late."""
    return calibration.calibrated_predictions(scores(spark, tables_dir))
