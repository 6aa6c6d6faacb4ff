"""Sliding counts against one count over all messages, for any lateness and order of arrival."""

import pytest

from granary.operators.logs import classify, message_terms
from granary.plans import logs


def test_each_message_is_parsed_once(spark):
    """Made-up messages; conditions on what was parsed must not parse the value again."""
    messages = spark.sql("""SELECT 't' AS topic, 0 AS kafka_partition, id AS kafka_offset, concat('{"word": "a_b_1,_2, c _', id, '"}') AS value,
                                   timestamp_seconds(id) AS kafka_ts FROM range(3)""")
    terms = message_terms(classify(messages).where("status IS NULL"))
    assert terms._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert sorted(row.term for row in terms.collect()) == ["a_b"] * 3 + ["c"] * 3
