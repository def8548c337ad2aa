"""Property-based tests that customer totals reconcile for arbitrary orders."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storetally import customers
from tests.records import make_order
from tests.support import collect_sorted_tuples

CONTACT_STRATEGY = st.sampled_from(
    [None, "", " ", "1", "\N{IDEOGRAPHIC SPACE}1", "a", "A", "김"]
)
ORDER_STRATEGY = st.fixed_dictionaries(
    {
        "amount": st.sampled_from([None, -1, 0, 1, 99_999, 100_000, 400_000]),
        "paid_at": st.sampled_from([None, -1, 0, 1]),
        "on": st.sampled_from([None, "2024-02-29", "2025-01-01"]),
        **dict.fromkeys(("name", "call", "email", "member_code"), CONTACT_STRATEGY),
    }
)


@given(st.lists(ORDER_STRATEGY, min_size=40, max_size=60))
@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
def test_customer_totals_reconcile_regardless_of_partitioning(rows, generated_orders):
    records = [make_order(seq, **fields) for seq, fields in enumerate(generated_orders)]
    orders = rows("shop_orders", *records)
    repartitioned_orders = rows("shop_orders", *reversed(records)).repartition(3)
    summary = customers.customer_summary(customers.purchases(orders))
    assert collect_sorted_tuples(summary) == collect_sorted_tuples(
        customers.customer_summary(customers.purchases(repartitioned_orders))
    )

    coverage = customers.count_paid_orders(orders).first()
    kpis = customers.headline_figures(summary).first()
    assert kpis.revenue == coverage.paid_amount - coverage.keyless_amount
    counts_by_dimension = (
        customers.tier_distribution(summary).groupBy("dimension").sum("customers")
    )
    assert collect_sorted_tuples(counts_by_dimension) == [
        ("amount", kpis.customers),
        ("count", kpis.customers),
    ]
