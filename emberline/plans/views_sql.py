"""DuckDB reference SQL for the query that summarizes all views."""

from emberline.plans.logs_sql import INGEST_ACCESS_LOG
from emberline.plans.movies_sql import INGEST_MOVIES, INGEST_RATINGS
from emberline.plans.purchases_sql import INGEST_PURCHASES
from emberline.plans.views import OVERVIEW

SQL_OVER_VIEWS = f"""
    WITH purchases AS ({INGEST_PURCHASES}), requests AS ({INGEST_ACCESS_LOG}),
         ratings AS ({INGEST_RATINGS}), movies AS ({INGEST_MOVIES})
    {OVERVIEW}
"""
