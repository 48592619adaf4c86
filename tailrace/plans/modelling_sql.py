"""DuckDB reference SQL for the closed-form results of :mod:`tailrace.plans.modelling`."""

from tailrace.plans.shared_sql import HORIZONS, TODAY

STORAGE_TRENDS = f"""
    WITH {HORIZONS}
    SELECT dam_id, horizon, count(*) AS n_values,
        regr_slope(percentage_full, (date - {TODAY}) / 365) AS slope_per_year,
        regr_intercept(percentage_full, (date - {TODAY}) / 365) AS fitted_today
    FROM dam_resources JOIN horizons ON date >= cutoff
    WHERE percentage_full BETWEEN 0 AND 110 GROUP BY ALL HAVING count(*) >= 3"""

IMPUTE_PERCENTAGE_FULL = """
    SELECT dam_id, date, storage_volume, coalesce(n, 0) AS n_training,
        ratio * storage_volume AS estimated_percentage_full
    FROM dam_resources LEFT JOIN (
        SELECT dam_id, count(*) AS n, median(percentage_full::DOUBLE / storage_volume) AS ratio
        FROM dam_resources WHERE storage_volume > 0 AND percentage_full > 0 GROUP BY dam_id
    ) USING (dam_id)
    WHERE percentage_full IS NULL AND storage_volume IS NOT NULL"""
