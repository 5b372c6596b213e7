"""Per-job configuration for comparing results with the cross-check SQL."""

from sectorcast import schemas

# Surrogate keys and model outputs, which the cross-check SQL cannot reproduce.
EXCLUDED_COLUMNS = {
    "dim_location": ["location_key"],
    "dim_weather_type": ["weather_type_key"],
    "dim_wind_type": ["wind_type_key"],
    "dimension_insert_only_merge": ["location_key"],
    "fact_weather_forecast": [
        f.name for f in schemas.FACT if f.dataType == schemas.KEY
    ],
    "max_temperature_correction": ["predicted_max"],
    "fog_probability_model": ["fog_probability"],
    "sector_climate_clusters": ["cluster"],
    "keyed_issue_log": ["issue_key"],
}
