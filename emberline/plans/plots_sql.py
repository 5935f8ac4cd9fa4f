"""DuckDB reference SQL for the forest plot queries that do not use a model."""

from emberline.models.cover import FEATURES

_PLOTS = (
    f"(SELECT sample_id, [{', '.join(FEATURES)}] AS features, label FROM cover_samples)"
)

SCAN_CSV_SCHEMA = "SELECT * FROM cover_samples"

INGEST_COVER_SAMPLES = f"""
    SELECT * FROM {_PLOTS} WHERE len(list_filter(features, lambda feature: isfinite(feature))) = 54
"""

DECODE_ONE_HOT = f"""
    SELECT sample_id, list_position(flags[11:14], true) - 1 AS area, list_position(flags[15:54], true) - 1 AS soil
    FROM (SELECT *, list_transform(features, lambda flag: flag <> 0 AND NOT isnan(flag)) AS flags FROM {_PLOTS})
"""
