"""DuckDB reference query for the training table after the entire feed has been processed."""

from mailtide.plans import training_sql

TRAINING_ROWS = training_sql.FEED_TRAINING_ROWS
