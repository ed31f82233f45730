"""Column groups and schema definitions for the station feed."""

COORDINATES = ("latitude", "longitude")
MAIN_VARIABLES = (
    "temperature_celsius",
    "humidity",
    "pressure_mb",
    "wind_kph",
    "precip_mm",
)
PARTICULATES = ("air_quality_pm2_5", "air_quality_pm10")
GASES = (
    "air_quality_ozone",
    "air_quality_nitrogen_dioxide",
    "air_quality_carbon_monoxide",
    "air_quality_sulphur_dioxide",
)
AIR_QUALITY = PARTICULATES + GASES

# Continuous measurements that are checked for outliers.
SENSORS = (
    MAIN_VARIABLES
    + ("cloud", "feels_like_celsius", "visibility_km", "uv_index", "gust_kph")
    + PARTICULATES
)
# Order of the outlier flag and z-score columns in the processed table.
PROCESSED_COLUMN_ORDER = (
    "temperature_celsius",
    "wind_kph",
    "pressure_mb",
    "precip_mm",
    "humidity",
    *SENSORS[5:],
    *COORDINATES,
)
MEASUREMENTS = COORDINATES + SENSORS + GASES

# Exogenous predictors of daily temperature, used alongside its own history and calendar features.
COVARIATES = MAIN_VARIABLES[1:] + ("cloud", "air_quality_pm2_5")

CATEGORICAL_COLUMNS = (
    "country",
    "location_name",
    "condition_text",
    "wind_direction",
    "moon_phase",
)
HISTOGRAM_VARIABLES = MAIN_VARIABLES + ("uv_index", "air_quality_pm2_5")

# Field names and types of a raw feed record; ``last_updated`` is still an unparsed string.
FEED_FIELDS = {
    "location_name": "string",
    "country": "string",
    "last_updated": "string",
    "last_updated_epoch": "bigint",
    **dict.fromkeys(MEASUREMENTS, "double"),
    "condition_text": "string",
    "wind_direction": "string",
    "moon_phase": "string",
}
REQUIRED_FEED_FIELDS = ("location_name", "last_updated", "last_updated_epoch")


def to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


READINGS_SCHEMA = to_ddl({"row_no": "bigint", **FEED_FIELDS})
OBSERVATIONS_SCHEMA = to_ddl(
    {
        "obs_id": "bigint",
        "location_name": "string",
        "country": "string",
        "last_updated": "timestamp_ntz",
        **dict.fromkeys(
            COORDINATES + MAIN_VARIABLES + ("cloud",) + AIR_QUALITY + ("uv_index",),
            "double",
        ),
        "condition_text": "string",
    }
)
EXTERNAL_FORECASTS_SCHEMA = "forecast_id bigint, location_name string, model string, target_day date, predicted_celsius double"
