"""DuckDB SQL for the dashboard's headline metrics and machine panels."""

from meterloom.plans.inputs_sql import FORECASTS_CTE, ZSCORES_CTES, zscores_sql
from meterloom.plans.loading_sql import PARSED_LINES_CTES

DASHBOARD_REFRESH = f"""
WITH {ZSCORES_CTES}, {FORECASTS_CTE},
totals AS (SELECT plant_id, run_id, fsum(hourly_pow) AS agg_pow FROM newest GROUP BY ALL),
alerts AS (SELECT plant_id, count(*) AS n FROM plant_z WHERE zscore_anomaly GROUP BY ALL)
SELECT plant_id, run_id, agg_pow, agg_pow * 180 AS may_bill, agg_pow * 0.424 AS may_carbon,
       coalesce(n, 0) AS anomaly_count,
       format('{{:,}} kWh', round_even(agg_pow, 0)::BIGINT) AS energy_text,
       printf('%.2f', may_bill / 1e8) || ' 억원' AS bill_text,
       printf('%.1f', may_carbon / 1e4) || ' 만 kgCO2' AS carbon_text
FROM totals LEFT JOIN alerts USING (plant_id)"""

UPLOADS_TO_MACHINE_PANELS = f"""
WITH {PARSED_LINES_CTES},
current_uploads AS (
    SELECT file_id FROM export_files
    QUALIFY row_number() OVER (
        PARTITION BY plant_id, file_name ORDER BY uploaded_at DESC, file_id DESC) = 1),
hours AS (
    SELECT plant_id, equipment, date_trunc('hour', reading_time) AS dt, count(*) AS n_lines,
           if(min(active_power) = max(active_power), min(active_power), favg(active_power))
               AS hourly_pow
    FROM accepted SEMI JOIN current_uploads USING (file_id) GROUP BY ALL),
scored AS ({zscores_sql("hours", "plant_id, equipment")}),
ranking AS (
    SELECT plant_id, equipment, count(*) AS anomaly_count,
           row_number() OVER (PARTITION BY plant_id ORDER BY count(*) DESC, equipment) AS place
    FROM scored WHERE zscore_anomaly AND dt < '2025-05-01' GROUP BY plant_id, equipment)
SELECT hours.*, z_score, zscore_anomaly, coalesce(anomaly_count, 0) AS anomaly_count,
       place::INTEGER AS place
FROM hours JOIN scored USING (plant_id, equipment, dt)
LEFT JOIN ranking USING (plant_id, equipment)"""
