"""Properties of the models: redelivered (repeated) rows and any arrival
order or partitioning leave silver and gold unchanged."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardlake.plans.models import Models
from cardlake.sources.tables import read_table
from tests.helpers import normalized

MODELS = ["stg_order_created", "stg_card_catalog_entry_inserted", "stg_manufacturing_batch",
          "dim_card", "fct_orders", "fct_batch_performance"]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000), fraction=st.floats(min_value=0.05, max_value=0.9),
       partitions=st.integers(min_value=1, max_value=9))
def test_repeats_and_order_do_not_change_models(spark, sf0001, seed, fraction, partitions):
    raw = read_table(spark, sf0001, "raw_events")
    repeated = raw.unionByName(raw.sample(fraction=fraction, seed=seed)).repartition(partitions)
    base, noisy = Models(raw), Models(repeated)
    for name in MODELS:
        assert normalized(map(tuple, getattr(base, name).collect())) == \
            normalized(map(tuple, getattr(noisy, name).collect())), name
