"""Jobs read only the columns and rows that they need."""

import re

import pytest

from martworks.jobs import orders
from martworks.sources.deliveries import read_feed
from tests.plans import get_physical_plan


def test_delivery_filter_is_pushed_down_to_scan(spark, sample_dir):
    feed = read_feed(spark, sample_dir, "raw_order_updates")
    pending_feed = feed.only(lambda delivery: delivery.batch_no > 4)
    assert "PushedFilters: [In(batch_no, [5,6])]" in get_physical_plan(
        pending_feed.rows
    )
