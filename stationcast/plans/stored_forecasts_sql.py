"""DuckDB SQL query for the stored models' predictions."""

from stationcast.plans.features_sql import FEATURE_MATRIX

STORED_PREDICTIONS = f"""
    WITH RECURSIVE days AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({FEATURE_MATRIX})),
    cells AS MATERIALIZED (
        FROM (SELECT * EXCLUDE (location_name, day, temperature_celsius) FROM days)
        UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (id))))),
    branches AS MATERIALIZED (
        SELECT tree_id, model, tree_weight, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM model_trees),
    visits AS (
        SELECT id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node FROM days
        UNION ALL
        SELECT id, tree_id, if(value > threshold, right_child, left_child)
        FROM visits JOIN branches USING (tree_id, node) LEFT JOIN cells USING (id, feature) WHERE feature IS NOT NULL)
    SELECT location_name, day, model, temperature_celsius AS actual, sum(tree_weight * leaf_value) AS predicted
    FROM visits JOIN branches USING (tree_id, node) JOIN days USING (id) GROUP BY ALL"""
