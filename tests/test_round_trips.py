"""Jobs whose result has no reference SQL, checked by round trips and brute force."""

import json
from decimal import Decimal
from orderflow.plans import commerce


def test_revenue_messages_round_trip(spark, odd):
    msgs = commerce.encode_revenue_messages(spark, odd).collect()
    rev = {(r.customer_id, r.time): r.total_revenue for r in commerce.cumulative_revenue(spark, odd).collect()}
    assert len(msgs) == len(rev)
    for m in msgs:
        body = json.loads(m.msg_value, parse_float=Decimal)
        assert set(body) == {"customerId", "totalRevenue"} and body["customerId"] == m.msg_key
        assert Decimal(body["totalRevenue"]) == rev[(m.msg_key, m.time)]
