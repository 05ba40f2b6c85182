"""Write-audit-publish: overwrite a table only after the written delivery passes its checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from martworks.operators.checks import Check
from martworks.plans.raw_layer import write_delivery_drafts
from martworks.plans.results import ModelResult, run_tests
from martworks.session import map_in_parallel
from martworks.sources.deliveries import Feed
from martworks.tables.table import Table
from martworks.tables.versions import Version


@dataclass(frozen=True)
class PublishResult:
    """A delivery's check results, and the live version after it was published or rejected."""

    batch_no: int
    result: ModelResult
    live: Version | None


def publish_passing_deliveries(
    table: Table, feed: Feed, checks: Sequence[Check]
) -> list[PublishResult]:
    """Overwrite the table with each passing delivery newer than the live one, oldest first."""
    live_batch_no = table.note("batch_no")
    pending = feed.only(
        lambda delivery: live_batch_no is None or delivery.batch_no > live_batch_no
    )
    drafts = write_delivery_drafts(table, pending)
    results = map_in_parallel(
        table.spark,
        lambda draft: run_tests(table.read_draft(draft), table.name, checks),
        drafts,
    )
    publish_results = []
    for batch_no, draft, result in zip(pending.batch_numbers, drafts, results):
        result.report()
        if result.succeeded:
            table.replace(draft, {"batch_no": batch_no})
        publish_results.append(PublishResult(batch_no, result, table.current()))
    return publish_results
