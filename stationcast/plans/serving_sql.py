"""DuckDB SQL query for the status of each logged request."""

REQUEST_STATUSES = """
    WITH filled AS (
        SELECT * REPLACE (coalesce(horizon, 30) AS horizon, coalesce(model, 'depthwise_boosting') AS model)
        FROM service_requests),
    judged AS (
        SELECT *, CASE
            WHEN endpoint NOT IN ('forecast', 'explainability') OR location_name IS NULL
                OR endpoint = 'forecast' AND horizon NOT BETWEEN 7 AND 90 THEN 'invalid'
            WHEN NOT EXISTS (FROM observations WHERE location_name = filled.location_name) THEN 'unknown_location'
            WHEN endpoint = 'explainability' AND NOT bool_or(endpoint = 'forecast' AND horizon = 30)
                OVER (PARTITION BY location_name ORDER BY requested_at, request_id) THEN 'no_forecast'
            END AS refusal
        FROM filled)
    SELECT request_id, coalesce(refusal, if(row_number() OVER same = 1, 'computed', 'cached')) AS status,
        if(refusal IS NULL, first_value(request_id) OVER same, NULL) AS served_by
    FROM judged
    WINDOW same AS (
        PARTITION BY refusal, endpoint, location_name, if(endpoint = 'forecast', horizon::VARCHAR, model)
        ORDER BY requested_at, request_id)"""
