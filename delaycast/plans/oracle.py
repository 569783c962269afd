"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each query reads the raw tables as views under their own names.  Tests run the
Spark job of the same name and compare the two results row by row.
"""

from delaycast.schemas import RAW_FLIGHT_SCHEMA

# Wide predictions: distinct score rows, ensemble percentages and three-level bands.
WIDE_PREDICTIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_scores),
e AS (SELECT *, (rf_pre + gbt_pre) / 2 AS pre, (rf_in + gbt_in) / 2 AS inf FROM s)
SELECT scored_at AS prediction_timestamp, airline_name, airline_code, fl_number,
       origin_airport_code || ' → ' || destination_airport_code AS route,
       origin_airport_code, destination_airport_code, flight_date, dep_delay,
       CAST(pre * 100 AS DECIMAL(5,2)) AS probability_delay_pre_pct,
       CASE WHEN pre >= 0.7 THEN 'High' WHEN pre >= 0.5 THEN 'Medium' WHEN pre IS NOT NULL THEN 'Low' END AS delay_risk_pre_dep,
       CAST(inf * 100 AS DECIMAL(5,2)) AS probability_delay_in_pct,
       CASE WHEN inf >= 0.7 THEN 'High' WHEN inf >= 0.5 THEN 'Medium' WHEN inf IS NOT NULL THEN 'Low' END AS delay_risk_in_flight,
       CAST(rf_pre * 100 AS DECIMAL(5,2)) AS rf_pre_pct, CAST(gbt_pre * 100 AS DECIMAL(5,2)) AS gbt_pre_pct,
       CAST(rf_in * 100 AS DECIMAL(5,2)) AS rf_in_pct, CAST(gbt_in * 100 AS DECIMAL(5,2)) AS gbt_in_pct,
       CASE WHEN arrival_delay >= 15 THEN 'Yes' WHEN arrival_delay < 15 THEN 'No' END AS actual_delayed,
       CASE WHEN arrival_delay >= 15 THEN 1.0 WHEN arrival_delay < 15 THEN 0.0 END::DOUBLE AS label,
       batch_id, crs_dep_time
FROM e
"""


def _over_wide(body: str) -> str:
    return f"WITH w AS ({WIDE_PREDICTIONS_SQL}) {body}"


# Long predictions: two rows per distinct score row, the phase mean falling back to a member, then 0.
LONG_PREDICTIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_scores)
SELECT *, 'pre' AS flight_phase, coalesce((rf_pre + gbt_pre) / 2, rf_pre, gbt_pre, 0.0) AS p FROM s
UNION ALL
SELECT *, 'in' AS flight_phase, coalesce((rf_in + gbt_in) / 2, rf_in, gbt_in, 0.0) AS p FROM s
"""


def _over_long(body: str) -> str:
    return f"WITH l AS ({LONG_PREDICTIONS_SQL}) {body}"


# Federal holidays over the history years plus one each side, with 0-3 and 0-7 day neighbourhoods.
HOLIDAY_CALENDAR_SQL = """
WITH span AS (SELECT year(min(FL_DATE)) - 1 AS lo, year(max(FL_DATE)) + 1 AS hi FROM flight_records),
years AS (SELECT unnest(generate_series((SELECT lo FROM span) - 1, (SELECT hi FROM span) + 1)) AS y),
fixed AS (SELECT make_date(y, m, d) AS h FROM years, (VALUES (1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0)) f(m, d, since)
          WHERE y >= since),
observed AS (SELECT h FROM fixed
             UNION ALL SELECT CASE dayofweek(h) WHEN 6 THEN h - 1 ELSE h + 1 END FROM fixed WHERE dayofweek(h) IN (0, 6)),
floating AS (SELECT make_date(y, m, 1) + CAST((wd - dayofweek(make_date(y, m, 1)) + 7) % 7 + 7 * (n - 1) AS INTEGER) AS h
             FROM years, (VALUES (1, 1, 3), (2, 1, 3), (9, 1, 1), (10, 1, 2), (11, 4, 4)) f(m, wd, n)
             UNION ALL SELECT make_date(y, 5, 31) - CAST((dayofweek(make_date(y, 5, 31)) + 6) % 7 AS INTEGER) FROM years),
hol AS (SELECT DISTINCT h FROM (SELECT h FROM observed UNION ALL SELECT h FROM floating)),
dates AS (SELECT CAST(unnest(generate_series(make_date((SELECT lo FROM span), 1, 1)::TIMESTAMP,
                                             make_date((SELECT hi FROM span), 12, 31)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS flight_date),
gap AS (SELECT d.flight_date, min(abs(d.flight_date - hol.h)) AS g FROM dates d JOIN hol ON abs(d.flight_date - hol.h) <= 7
        GROUP BY d.flight_date)
SELECT d.flight_date, coalesce(g = 0, false) AS is_holiday, coalesce(g <= 3, false) AS is_near_holiday,
       coalesce(g <= 7, false) AS is_holiday_period
FROM dates d LEFT JOIN gap USING (flight_date)"""

# The 23-column Silver table over the raw flight file.
SILVER_SQL = f"""
WITH cal AS ({HOLIDAY_CALENDAR_SQL})
SELECT AIRLINE AS airline_name, upper(trim(AIRLINE_CODE)) AS airline_code, FL_NUMBER AS fl_number,
       upper(trim(ORIGIN)) AS origin_airport_code, upper(trim(DEST)) AS destination_airport_code, FL_DATE AS flight_date,
       month(FL_DATE) AS flight_month, year(FL_DATE) AS flight_year, CRS_DEP_TIME AS crs_dep_time,
       CRS_ARR_TIME AS crs_arr_time, CRS_ELAPSED_TIME AS crs_elapsed_time, DEP_DELAY AS dep_delay,
       CASE WHEN lower(ARR_DELAY::VARCHAR) = 'nan' THEN NULL ELSE ARR_DELAY END AS arrival_delay, DISTANCE AS distance,
       dayofweek(FL_DATE) + 1 AS day_of_week, weekofyear(FL_DATE) AS week_of_year, day(FL_DATE) AS day_of_month,
       quarter(FL_DATE) AS quarter,
       CASE WHEN month(FL_DATE) IN (12, 1, 2) THEN 'Winter' WHEN month(FL_DATE) IN (3, 4, 5) THEN 'Spring'
            WHEN month(FL_DATE) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       dayofweek(FL_DATE) IN (0, 6) AS is_weekend, coalesce(cal.is_holiday, false) AS is_holiday,
       coalesce(cal.is_near_holiday, false) AS is_near_holiday, coalesce(cal.is_holiday_period, false) AS is_holiday_period
FROM flight_records LEFT JOIN cal ON cal.flight_date = FL_DATE
WHERE FL_DATE IS NOT NULL AND year(FL_DATE) <> 2020"""

# (model, label, p) rows of the stored models and the two phase ensembles, both known.
MODEL_SCORES_SQL = """
WITH s AS (SELECT DISTINCT * FROM flight_scores),
e AS (SELECT *, CASE WHEN arrival_delay >= 15 THEN 1.0 WHEN arrival_delay < 15 THEN 0.0 END AS label,
             (rf_pre + gbt_pre) / 2 AS ens_pre, (rf_in + gbt_in) / 2 AS ens_in FROM s),
m AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS model, label, {c} AS p FROM e"
                               for c in ("rf_pre", "gbt_pre", "rf_in", "gbt_in", "ens_pre", "ens_in")) + """)
SELECT * FROM m WHERE label IS NOT NULL AND p IS NOT NULL
"""

# The reports' default clock: the UTC date of the latest score.
AS_OF_DATE_SQL = "(SELECT CAST(max(scored_at) AT TIME ZONE 'UTC' AS DATE) FROM flight_scores)"


def _mean2(col: str) -> str:
    return f"round(avg({col})::DECIMAL(18,6), 2)::DOUBLE"


def _severity(col: str, levels=("High", "Medium", "Low")) -> str:
    whens = " ".join(f"WHEN '{v}' THEN {i}" for i, v in enumerate(levels, start=1))
    return f"CASE {col} {whens} ELSE {len(levels) + 1} END"


# Silver rows without calendar columns: codes cleaned, NULL dates and 2020 removed.
SILVER_CORE_SQL = """
SELECT AIRLINE AS airline_name, upper(trim(AIRLINE_CODE)) AS airline_code, FL_NUMBER AS fl_number,
       upper(trim(ORIGIN)) AS origin_airport_code, upper(trim(DEST)) AS destination_airport_code,
       FL_DATE AS flight_date, CRS_ELAPSED_TIME AS crs_elapsed_time, DEP_DELAY AS dep_delay,
       CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END AS arrival_delay, DISTANCE AS distance
FROM flight_records WHERE FL_DATE IS NOT NULL AND year(FL_DATE) <> 2020
"""


def _missing_cell(col: str) -> str:
    """NULL or NaN; NaN is tested on its text form, which column statistics cannot fold away."""
    return f"({col} IS NULL OR lower({col}::VARCHAR) = 'nan')"


def _missing_sql() -> str:
    parts = []
    for f in RAW_FLIGHT_SCHEMA.fields:
        cond = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "")
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing, count(*) AS total, "
                     f"round(100.0 * count(*) FILTER (WHERE {cond}) / count(*), 2) AS missing_pct FROM flight_records")
    return "\nUNION ALL\n".join(parts)


ORACLE_SQL: dict[str, str] = {
    "table_overview": """
SELECT count(*) AS n_rows, 32 AS n_columns, min(FL_DATE) AS first_date, max(FL_DATE) AS last_date,
       year(min(FL_DATE)) AS first_year, year(max(FL_DATE)) AS last_year FROM flight_records""",
    "delay_rate": """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE ARR_DELAY > 0 AND NOT isnan(ARR_DELAY)) AS n_delayed,
       round(100.0 * count(*) FILTER (WHERE ARR_DELAY > 0 AND NOT isnan(ARR_DELAY)) / count(*), 2) AS delay_rate_pct
FROM flight_records""",
    "airline_counts": """
SELECT AIRLINE AS airline, count(*) AS flights FROM flight_records WHERE AIRLINE IS NOT NULL
GROUP BY AIRLINE ORDER BY flights DESC, airline""",
    "top_destinations": """
SELECT dest, flights, rank FROM (
  SELECT DEST AS dest, count(*) AS flights, row_number() OVER (ORDER BY count(*) DESC, DEST) AS rank
  FROM flight_records WHERE DEST IS NOT NULL GROUP BY DEST) WHERE rank <= 20""",
    "monthly_delay": """
SELECT year(FL_DATE) AS year, month(FL_DATE) AS month, count(*) AS flights, avg(ARR_DELAY) AS avg_arrival_delay
FROM flight_records WHERE FL_DATE IS NOT NULL AND ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY)
GROUP BY 1, 2""",
    "pandemic_year_impact": """
WITH r AS (SELECT year(FL_DATE) AS y, CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END AS d FROM flight_records)
SELECT round(avg(d) FILTER (WHERE y = 2020), 2) AS avg_delay_in_year,
       round(avg(d) FILTER (WHERE y <> 2020), 2) AS avg_delay_other_years, round(avg(d), 2) AS avg_delay_all,
       count(*) AS rows_before, count(*) FILTER (WHERE y IS NOT NULL AND y <> 2020) AS rows_after FROM r""",
    "missing_profile": _missing_sql(),
    "route_stats": f"""
SELECT origin_airport_code, destination_airport_code, round(avg(distance), 1) AS avg_distance,
       round(avg(crs_elapsed_time), 1) AS avg_elapsed_time, count(*) AS sample_size
FROM ({SILVER_CORE_SQL}) WHERE distance IS NOT NULL AND NOT isnan(distance)
  AND crs_elapsed_time IS NOT NULL AND NOT isnan(crs_elapsed_time)
GROUP BY 1, 2""",
    "label_distribution": f"""
WITH s AS (SELECT CASE WHEN arrival_delay >= 15 THEN 1.0 WHEN arrival_delay < 15 THEN 0.0 END::DOUBLE AS label
           FROM ({SILVER_CORE_SQL}))
SELECT label, count(*) AS flights, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct FROM s GROUP BY label""",
    "class_weights": """
WITH t AS (SELECT row_id, target FROM delay_matrix WHERE split = 'train'),
c AS (SELECT target, count(*) AS n_c FROM t GROUP BY target)
SELECT t.row_id, t.target, (SELECT count(*) FROM t) / ((SELECT count(*) FROM c) * c.n_c) AS weight
FROM t JOIN c USING (target)""",
    "matrix_profile": """
SELECT split, count(*) AS n_rows, 20 AS n_features,
       sum(""" + " + ".join(f"(CASE WHEN {_missing_cell(f"f{i:02d}")} THEN 1 ELSE 0 END)" for i in range(1, 21)) + """) AS nan_features,
       count(*) FILTER (WHERE """ + _missing_cell("target") + """) AS nan_target,
       avg(target) FILTER (WHERE NOT (""" + _missing_cell("target") + """)) AS positive_rate,
       (sum(""" + " + ".join(f"(CASE WHEN {_missing_cell(f"f{i:02d}")} THEN 1 ELSE 0 END)" for i in range(1, 21)) + """)
        + count(*) FILTER (WHERE """ + _missing_cell("target") + """)) = 0 AS passed
FROM delay_matrix GROUP BY split""",
    "predictions_wide": WIDE_PREDICTIONS_SQL,
    "airline_risk_counts": _over_wide(
        "SELECT airline_name, delay_risk_in_flight AS risk_level, count(*) AS flight_count FROM w GROUP BY 1, 2"),
    "route_heatmap": _over_wide(
        "SELECT origin_airport_code, destination_airport_code, count(*) AS flight_count, "
        "round(avg(probability_delay_in_pct)::DECIMAL(18,6), 1)::DOUBLE AS avg_delay_prob FROM w GROUP BY 1, 2"),
    "risk_vs_actual": _over_wide(
        "SELECT delay_risk_in_flight AS predicted_risk, actual_delayed, count(*) AS count FROM w "
        "WHERE actual_delayed IN ('Yes', 'No') GROUP BY 1, 2"),
    "airline_mean_risk": _over_wide(
        "SELECT airline_name, avg(probability_delay_pre_pct::DOUBLE) AS avg_delay_prob_pre, "
        "avg(probability_delay_in_pct::DOUBLE) AS avg_delay_prob_in, count(*) AS flight_count FROM w GROUP BY 1"),
    "batch_risk_summary": _over_wide("""
SELECT 'pre_departure' AS phase, count(*) AS total, count(*) FILTER (WHERE delay_risk_pre_dep = 'High') AS high,
       round(100.0 * count(*) FILTER (WHERE delay_risk_pre_dep = 'High') / count(*), 1) AS high_pct,
       count(*) FILTER (WHERE delay_risk_pre_dep = 'Medium') AS medium, count(*) FILTER (WHERE delay_risk_pre_dep = 'Low') AS low FROM w
UNION ALL
SELECT 'in_flight', count(*), count(*) FILTER (WHERE delay_risk_in_flight = 'High'),
       round(100.0 * count(*) FILTER (WHERE delay_risk_in_flight = 'High') / count(*), 1),
       count(*) FILTER (WHERE delay_risk_in_flight = 'Medium'), count(*) FILTER (WHERE delay_risk_in_flight = 'Low') FROM w"""),
    "hourly_pattern": _over_wide(
        "SELECT hour(prediction_timestamp AT TIME ZONE 'UTC') AS hour_of_day, count(*) AS prediction_count, "
        "round(avg(probability_delay_in_pct)::DECIMAL(18,6), 2)::DOUBLE AS avg_delay_prob FROM w GROUP BY 1"),
    "overview": _over_wide(f"""
SELECT count(*) AS total_flights, count(*) FILTER (WHERE delay_risk_in_flight = 'High') AS high_risk_flights,
       {_mean2('probability_delay_in_pct')} AS avg_delay_probability, count(DISTINCT airline_code) AS total_airlines,
       count(DISTINCT route) AS total_routes
FROM w WHERE CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) = {AS_OF_DATE_SQL}"""),
    "daily_trend": _over_wide(f"""
SELECT flight_date AS date, count(*) AS total_flights, {_mean2('probability_delay_in_pct')} AS avg_delay_prob,
       count(*) FILTER (WHERE delay_risk_in_flight = 'High') AS high_risk_flights
FROM w WHERE flight_date >= {AS_OF_DATE_SQL} - INTERVAL 30 DAY GROUP BY flight_date"""),
    "phase_comparison": _over_wide(f"""
SELECT 'Pre-Departure' AS model, {_mean2('probability_delay_pre_pct')} AS avg_delay_prob,
       count(*) FILTER (WHERE delay_risk_pre_dep = 'High') AS high_risk_count,
       count(*) FILTER (WHERE delay_risk_pre_dep = 'Medium') AS medium_risk_count,
       count(*) FILTER (WHERE delay_risk_pre_dep = 'Low') AS low_risk_count FROM w
UNION ALL
SELECT 'In-Flight', {_mean2('probability_delay_in_pct')}, count(*) FILTER (WHERE delay_risk_in_flight = 'High'),
       count(*) FILTER (WHERE delay_risk_in_flight = 'Medium'), count(*) FILTER (WHERE delay_risk_in_flight = 'Low') FROM w"""),
    "departure_delay_impact": _over_wide(f"""
SELECT CASE b WHEN 1 THEN 'On Time / Early' WHEN 2 THEN '1-15 mins late' WHEN 3 THEN '16-30 mins late'
              WHEN 4 THEN '31-60 mins late' ELSE '60+ mins late' END AS departure_status,
       count(*) AS flight_count, {_mean2('probability_delay_in_pct')} AS avg_arrival_delay_prob,
       count(*) FILTER (WHERE delay_risk_in_flight = 'High') AS high_risk_arrivals, b AS bucket_order
FROM (SELECT *, CASE WHEN dep_delay <= 0 THEN 1 WHEN dep_delay <= 15 THEN 2 WHEN dep_delay <= 30 THEN 3
                     WHEN dep_delay <= 60 THEN 4 ELSE 5 END AS b FROM w) GROUP BY b"""),
    "model_spread": _over_wide(" UNION ALL ".join(
        f"SELECT '{name}' AS model, {_mean2(col)} AS avg_delay_prob, round(stddev_samp({col}::DOUBLE), 2) AS std_dev FROM w"
        for name, col in (("Random Forest", "rf_pre_pct"), ("GBT", "gbt_pre_pct"), ("Ensemble", "probability_delay_pre_pct")))),
    "risk_distribution": _over_wide(f"""
SELECT delay_risk_in_flight AS risk_level, count(*) AS flight_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1)::DOUBLE AS percentage,
       {_severity('delay_risk_in_flight')} AS severity
FROM w GROUP BY delay_risk_in_flight"""),
    "prediction_summary": _over_long("""
SELECT count(*) AS total, count(*) FILTER (WHERE flight_phase = 'pre') AS pre_departure,
       count(*) FILTER (WHERE flight_phase = 'in') AS in_flight, count(*) FILTER (WHERE p > 0.5) AS delayed,
       count(*) FILTER (WHERE NOT p > 0.5) AS on_time,
       round(100.0 * count(*) FILTER (WHERE p > 0.5) / count(*), 1)::DOUBLE AS delayed_pct,
       round(100.0 * count(*) FILTER (WHERE NOT p > 0.5) / count(*), 1)::DOUBLE AS on_time_pct, avg(p) AS avg_probability
FROM l"""),
    "risk_by_phase": _over_long(f"""
SELECT risk_category, flight_phase, count(*) AS prediction_count, round(avg(p * 100), 1) AS avg_delay_prob_pct,
       {_severity('risk_category', ('High Risk', 'Medium Risk', 'Low Risk'))} AS severity
FROM (SELECT *, CASE WHEN p >= 0.75 THEN 'High Risk' WHEN p >= 0.5 THEN 'Medium Risk' WHEN p >= 0.25 THEN 'Low Risk'
                     ELSE 'Very Low Risk' END AS risk_category FROM l)
GROUP BY 1, 2"""),
    "airline_ranking": _over_wide(f"""
SELECT airline_name, count(*) AS total_flights, {_mean2('probability_delay_pre_pct')} AS avg_pre_delay_prob,
       {_mean2('probability_delay_in_pct')} AS avg_in_delay_prob,
       count(*) FILTER (WHERE delay_risk_in_flight = 'High') AS high_risk_count,
       round(100.0 * count(*) FILTER (WHERE delay_risk_in_flight = 'High') / count(*), 1)::DOUBLE AS high_risk_pct
FROM w GROUP BY airline_name HAVING count(*) >= 3"""),
    "airline_summary": _over_long("""
SELECT airline_name, count(*) AS total_predictions, count(*) FILTER (WHERE p > 0.5) AS predicted_delays,
       round(avg(p * 100), 1) AS avg_delay_prob_pct,
       round(100.0 * count(*) FILTER (WHERE p > 0.5) / count(*), 1)::DOUBLE AS delay_rate_pct
FROM l GROUP BY airline_name"""),
    "model_agreement": _over_wide(f"""
SELECT delay_risk_in_flight AS risk_level, count(*) AS flight_count, {_mean2('rf_in_pct')} AS avg_rf_prediction,
       {_mean2('gbt_in_pct')} AS avg_gbt_prediction, {_mean2('probability_delay_in_pct')} AS avg_ensemble,
       {_mean2('abs(rf_in_pct - gbt_in_pct)')} AS avg_model_disagreement, {_severity('delay_risk_in_flight')} AS severity
FROM w GROUP BY delay_risk_in_flight"""),
    "recent_by_risk": _over_wide(f"""
SELECT delay_risk_in_flight AS risk_level, count(*) AS recent_predictions,
       {_mean2('probability_delay_in_pct')} AS avg_delay_prob, {_severity('delay_risk_in_flight')} AS severity
FROM w WHERE prediction_timestamp >= (SELECT max(scored_at) FROM flight_scores) - INTERVAL 24 HOUR
         AND prediction_timestamp <= (SELECT max(scored_at) FROM flight_scores)
GROUP BY delay_risk_in_flight"""),
    "airline_risk_stack": _over_wide(f"""
SELECT airline_name, risk_level, count, severity FROM (
  SELECT airline_name, delay_risk_in_flight AS risk_level, count(*) AS count,
         {_severity('delay_risk_in_flight')} AS severity, sum(count(*)) OVER (PARTITION BY airline_name) AS total
  FROM w GROUP BY airline_name, delay_risk_in_flight) WHERE total >= 3"""),
    "high_risk_in_flight": _over_wide("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY probability_delay_in_pct DESC, prediction_timestamp DESC, airline_code, fl_number,
                                     flight_date, batch_id) AS rank,
         airline_name, airline_code || fl_number AS flight_number, route, flight_date,
         probability_delay_in_pct AS delay_probability, 'High' AS risk_level, dep_delay AS departure_delay_mins,
         prediction_timestamp
  FROM w WHERE delay_risk_in_flight = 'High') WHERE rank <= 20"""),
    "top_routes": _over_wide(f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_mean2('probability_delay_in_pct')} DESC NULLS LAST, route) AS rank, route,
         origin_airport_code, destination_airport_code, count(*) AS flight_count,
         {_mean2('probability_delay_pre_pct')} AS avg_pre_delay_prob, {_mean2('probability_delay_in_pct')} AS avg_in_delay_prob,
         round(avg(dep_delay), 1) AS avg_departure_delay_mins
  FROM w GROUP BY route, origin_airport_code, destination_airport_code HAVING count(*) >= 2) WHERE rank <= 20"""),
    "route_summary": _over_long("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg(p * 100) DESC, origin_airport_code, destination_airport_code) AS rank,
         origin_airport_code || ' → ' || destination_airport_code AS route, count(*) AS total_predictions,
         round(avg(p * 100), 1) AS avg_delay_prob_pct, count(*) FILTER (WHERE p > 0.5) AS predicted_delays
  FROM l GROUP BY origin_airport_code, destination_airport_code HAVING count(*) >= 2) WHERE rank <= 20"""),
    "confusion_matrix": f"""
WITH m AS ({MODEL_SCORES_SQL}),
cells AS (SELECT model, label::INT AS actual, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS predicted, count(*) AS n
          FROM m GROUP BY 1, 2, 3),
grid AS (SELECT model, a.actual, b.predicted FROM (SELECT DISTINCT model FROM m),
         (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT grid.model, grid.actual, grid.predicted, coalesce(cells.n, 0) AS n
FROM grid LEFT JOIN cells USING (model, actual, predicted)""",
    "roc_auc": f"""
WITH m AS ({MODEL_SCORES_SQL}),
r AS (SELECT model, label, rank() OVER (PARTITION BY model ORDER BY p) + (count(*) OVER (PARTITION BY model, p) - 1) / 2.0 AS rk
      FROM m)
SELECT model, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
         (sum(rk) FILTER (WHERE label = 1)
          - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
         / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END::DOUBLE AS auc
FROM r GROUP BY model""",
    "top_routes_pre_departure": _over_wide("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg(probability_delay_pre_pct::DOUBLE) DESC NULLS LAST, route) AS rank, route,
         avg(probability_delay_pre_pct::DOUBLE) AS avg_delay_prob, count(*) AS flight_count
  FROM w GROUP BY route) WHERE rank <= 10"""),
    "high_risk_pre_departure": _over_wide(f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY probability_delay_pre_pct DESC, prediction_timestamp DESC, airline_code, fl_number,
                                     flight_date, batch_id) AS rank,
         airline_name, airline_code || fl_number AS flight_number, route, flight_date,
         probability_delay_pre_pct AS delay_probability, 'High' AS risk_level, prediction_timestamp
  FROM w WHERE delay_risk_pre_dep = 'High' AND flight_date >= {AS_OF_DATE_SQL}) WHERE rank <= 20"""),
    "model_disagreement": _over_wide("""
SELECT rank, airline_name, flight_number, route, rf_prediction, gbt_prediction, ensemble_prediction, model_disagreement,
       risk_level FROM (
  SELECT row_number() OVER (ORDER BY abs(rf_in_pct - gbt_in_pct) DESC, prediction_timestamp DESC, airline_code,
                                     fl_number, flight_date, batch_id) AS rank,
         airline_name, airline_code || fl_number AS flight_number, route, rf_in_pct AS rf_prediction,
         gbt_in_pct AS gbt_prediction, probability_delay_in_pct AS ensemble_prediction,
         CAST(abs(rf_in_pct - gbt_in_pct) AS DECIMAL(6,2)) AS model_disagreement, delay_risk_in_flight AS risk_level
  FROM w WHERE abs(rf_in_pct - gbt_in_pct) > 15) WHERE rank <= 20"""),
    "high_risk_breakdown": _over_wide("""
SELECT row_number() OVER (ORDER BY probability_delay_in_pct DESC, prediction_timestamp DESC, airline_code, fl_number,
                                   flight_date, batch_id) AS rank,
       airline_name, airline_code || fl_number AS flight_number, route, flight_date, rf_in_pct, gbt_in_pct,
       probability_delay_in_pct AS ensemble, dep_delay
FROM w WHERE delay_risk_in_flight = 'High'"""),
    "recent_predictions": _over_wide("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY prediction_timestamp DESC, airline_code, fl_number, flight_date, batch_id) AS rank,
         prediction_timestamp, airline_name, airline_code || fl_number AS flight_number, route,
         probability_delay_in_pct AS delay_probability, delay_risk_in_flight AS risk_level
  FROM w WHERE prediction_timestamp >= (SELECT max(scored_at) FROM flight_scores) - INTERVAL 1 HOUR
           AND prediction_timestamp <= (SELECT max(scored_at) FROM flight_scores)) WHERE rank <= 50"""),
    "phase_shift": _over_long("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY abs(in_flight_prob - pre_departure_prob) DESC, airline_name, fl_number) AS rank,
         fl_number, airline_name, pre_departure_prob, in_flight_prob, in_flight_prob - pre_departure_prob AS probability_change
  FROM (SELECT fl_number, airline_name, max(round(p * 100, 1)) FILTER (WHERE flight_phase = 'pre') AS pre_departure_prob,
               max(round(p * 100, 1)) FILTER (WHERE flight_phase = 'in') AS in_flight_prob
        FROM l GROUP BY fl_number, airline_name)
  WHERE pre_departure_prob IS NOT NULL AND in_flight_prob IS NOT NULL) WHERE rank <= 20"""),
    "holiday_calendar": HOLIDAY_CALENDAR_SQL,
    "request_lookup_match": r"""
WITH el AS (SELECT row_number() OVER () AS eid, e FROM (SELECT unnest(data) AS e FROM feed_responses) WHERE e IS NOT NULL),
ids AS (SELECT DISTINCT eid, id FROM (
          SELECT eid, upper(trim(e.flight.iata)) AS id FROM el UNION ALL SELECT eid, trim(e.flight.number) FROM el)
        WHERE id IS NOT NULL AND id <> ''),
texts AS (SELECT eid, e.departure.scheduled AS t FROM el UNION ALL SELECT eid, e.departure.estimated FROM el
          UNION ALL SELECT eid, e.departure.actual FROM el),
dates AS (SELECT DISTINCT eid, d FROM (
            SELECT eid, try_strptime(trim(e.flight_date), '%Y-%m-%d')::DATE AS d FROM el
            UNION ALL
            SELECT eid, try_strptime(replace(regexp_extract(trim(t), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})', 0), 'T', ' '),
                                     '%Y-%m-%d %H:%M:%S')::DATE FROM texts)
          WHERE d IS NOT NULL),
cand AS (SELECT id, d, count(*) AS n FROM ids JOIN dates USING (eid) GROUP BY id, d),
req AS (SELECT request_id, upper(regexp_replace(trim(flight_iata), '\s', '', 'g')) AS q,
               CASE WHEN regexp_full_match(trim(flight_date), '\d{4}-\d{2}-\d{2}')
                    THEN try_strptime(trim(flight_date), '%Y-%m-%d')::DATE END AS d FROM flight_requests)
SELECT request_id, CASE WHEN length(q) >= 3 AND req.d IS NOT NULL THEN coalesce(n, 0) > 0 END AS found,
       CASE WHEN length(q) >= 3 AND req.d IS NOT NULL THEN coalesce(n, 0) END AS matches
FROM req LEFT JOIN cand ON cand.id = req.q AND cand.d = req.d""",
    "feed_filter": """
WITH el AS (SELECT response_id, fetched_at, p - 1 AS position, data[p] AS e
            FROM feed_responses, LATERAL (SELECT unnest(generate_series(1, len(data))) AS p)
            WHERE data IS NOT NULL)
SELECT response_id, position::INT AS position, e.flight_date AS flight_date, e.flight.iata AS flight_iata,
       upper(trim(e.airline.iata)) AS airline_code, upper(trim(e.departure.iata)) AS origin,
       upper(trim(e.arrival.iata)) AS dest, e.departure.scheduled AS scheduled
FROM el WHERE e IS NOT NULL AND upper(trim(e.airline.iata)) = 'NV' AND upper(trim(e.departure.iata)) = 'HBF'
ORDER BY fetched_at, response_id, position LIMIT 100""",
    "calendar_shares": f"""
WITH cal AS ({HOLIDAY_CALENDAR_SQL}),
s AS (SELECT c.flight_date, dayofweek(c.flight_date) IN (0, 6) AS is_weekend, coalesce(cal.is_holiday, false) AS is_holiday,
             coalesce(cal.is_near_holiday, false) AS is_near_holiday
      FROM ({SILVER_CORE_SQL}) c LEFT JOIN cal USING (flight_date))
SELECT 'is_weekend' AS flag, count(*) FILTER (WHERE is_weekend) AS flights,
       round(100.0 * count(*) FILTER (WHERE is_weekend) / count(*), 2)::DOUBLE AS pct FROM s
UNION ALL SELECT 'is_holiday', count(*) FILTER (WHERE is_holiday), round(100.0 * count(*) FILTER (WHERE is_holiday) / count(*), 2)::DOUBLE FROM s
UNION ALL SELECT 'is_near_holiday', count(*) FILTER (WHERE is_near_holiday),
       round(100.0 * count(*) FILTER (WHERE is_near_holiday) / count(*), 2)::DOUBLE FROM s""",
    "silver_build": SILVER_SQL,
    "gold_training_rows": f"""
WITH f AS (SELECT coalesce(airline_name, 'UNKNOWN') AS airline_name, coalesce(airline_code, 'UNKNOWN') AS airline_code, coalesce(origin_airport_code, 'UNKNOWN') AS origin_airport_code, coalesce(destination_airport_code, 'UNKNOWN') AS destination_airport_code, coalesce(season, 'UNKNOWN') AS season, coalesce(flight_month, 0) AS flight_month, coalesce(flight_year, 0) AS flight_year, coalesce(day_of_week, 0) AS day_of_week, coalesce(week_of_year, 0) AS week_of_year, coalesce(day_of_month, 0) AS day_of_month, coalesce(quarter, 0) AS quarter, coalesce(fl_number, 0) AS fl_number, CASE WHEN crs_elapsed_time IS NULL OR lower(crs_elapsed_time::VARCHAR) = 'nan' THEN 0 ELSE crs_elapsed_time END AS crs_elapsed_time, CASE WHEN distance IS NULL OR lower(distance::VARCHAR) = 'nan' THEN 0 ELSE distance END AS distance, CASE WHEN dep_delay IS NULL OR lower(dep_delay::VARCHAR) = 'nan' THEN 0 ELSE dep_delay END AS dep_delay, coalesce(crs_dep_time, 0) // 100 AS dep_hour, coalesce(crs_arr_time, 0) // 100 AS arr_hour, is_weekend, is_holiday, is_near_holiday, is_holiday_period, CASE WHEN arrival_delay >= 15 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
           FROM ({SILVER_SQL}) WHERE arrival_delay IS NOT NULL)
SELECT 'in_flight' AS phase, airline_name, airline_code, origin_airport_code, destination_airport_code, season, flight_month, flight_year, day_of_week, week_of_year, day_of_month, quarter, fl_number, crs_elapsed_time, distance, dep_delay, dep_hour, arr_hour, is_weekend, is_holiday, is_near_holiday, is_holiday_period, label FROM f
UNION ALL
SELECT 'pre_departure' AS phase, airline_name, airline_code, origin_airport_code, destination_airport_code, season, flight_month, flight_year, day_of_week, week_of_year, day_of_month, quarter, fl_number, crs_elapsed_time, distance, NULL::DOUBLE AS dep_delay, dep_hour, arr_hour, is_weekend, is_holiday, is_near_holiday, is_holiday_period, label FROM f""",
    "bronze_ingest": "SELECT *, TIMESTAMP '2026-04-01 00:00:00' AS bronze_ingestion_timestamp FROM flight_records",
    "airline_name_lookup": """
WITH el AS (SELECT unnest(data) AS e FROM feed_responses WHERE data IS NOT NULL),
codes AS (SELECT DISTINCT coalesce(nullif(upper(trim(e.airline.iata)), ''),
                                   nullif(upper(trim(substr(trim(e.flight.iata), 1, 2))), ''), 'UNKNOWN') AS airline_code
          FROM el WHERE e IS NOT NULL),
names AS (SELECT upper(trim(AIRLINE_CODE)) AS airline_code, min(AIRLINE) AS history_name FROM flight_records
          WHERE AIRLINE IS NOT NULL GROUP BY 1)
SELECT airline_code, coalesce(history_name, airline_code) AS airline_name, history_name IS NOT NULL AS from_history
FROM codes LEFT JOIN names USING (airline_code)""",
}

ORACLE_SQL["delay_cause_breakdown"] = """
WITH m AS (SELECT upper(trim(AIRLINE_CODE)) AS airline_code, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
                  unnest([DELAY_DUE_CARRIER, DELAY_DUE_WEATHER, DELAY_DUE_NAS, DELAY_DUE_SECURITY, DELAY_DUE_LATE_AIRCRAFT]) AS v FROM flight_records),
s AS (SELECT airline_code, cause, count(*) FILTER (v > 0 AND v::VARCHAR <> 'nan') AS n, coalesce(sum(v) FILTER (v::VARCHAR <> 'nan'), 0) AS t FROM m GROUP BY ALL)
SELECT airline_code, cause, n, t, t / nullif(n, 0), t / nullif(sum(t) OVER (PARTITION BY airline_code), 0) FROM s"""

ORACLE_SQL["route_day_delay_outlook"] = _over_wide("""
, f AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY airline_code, fl_number, origin_airport_code, destination_airport_code, flight_date
                                                   ORDER BY prediction_timestamp DESC, batch_id DESC, probability_delay_in_pct DESC NULLS LAST) = 1),
d AS (SELECT origin_airport_code AS o, destination_airport_code AS a, flight_date AS d, count(*) AS n,
             avg((delay_risk_in_flight = 'High')::INT) AS h, avg((delay_risk_in_flight = 'Medium')::INT) AS m, avg((delay_risk_in_flight = 'Low')::INT) AS l,
             min(row(probability_delay_in_pct, airline_code, fl_number)) AS b, max(probability_delay_in_pct) FILTER (delay_risk_in_flight = 'High') AS top
      FROM f WHERE delay_risk_in_flight IS NOT NULL GROUP BY ALL),
r AS (SELECT o, a, d, n, h, m, l, CASE WHEN top - b[1] > 10 THEN b END AS b FROM d)
SELECT o, a, d, n, h, m, l, b[2], b[3], b[1], rank() OVER (ORDER BY h DESC, b IS NULL DESC, b[1] DESC) FROM r""")
