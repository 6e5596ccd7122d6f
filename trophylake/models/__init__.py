"""Models trained on the warehouse's entities. Predictive models hold out part of the data for testing."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Return an ``is_test`` flag that is true for every fifth id. Test rows are scored but excluded from training."""
    return expr(f"{id_column} % {HOLDOUT_MODULUS} = 0 AS is_test")
