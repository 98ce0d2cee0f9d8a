"""Data quality gate: validate newly built marts and publish them only if they pass (write-audit-publish)."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from subtally.concurrency import for_each_table
from subtally.layers.marts import BUILD_ORDER, CHURNED
from subtally.layers.warehouse import Warehouse
from subtally.operators.joins import lookup
from subtally.operators.reshape import explode_records, union_all
from subtally.plans.publish import stored_form
from subtally.sources.stores import TableStore

FAILED_ROWS_TABLE = "failed_rows"
DEFAULT_LIMIT = 0.1


class RowRule(NamedTuple):
    """A row-level validation rule. A row of ``table`` fails if the SQL ``condition`` is true; a null result passes.

    If ``parent`` is set to a mart name and join key, the condition can reference ``parent.<column>``.
    """

    name: str
    table: str
    condition: str
    parent: tuple[str, str] | None = None

    def failing_rows(self, marts: Mapping[str, DataFrame]) -> DataFrame:
        """Return ``rule``, ``table_name`` and the full ``row`` as JSON for each row that fails this rule."""
        df = marts[self.table]
        row_json = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
        if self.parent:
            parent_table, join_key = self.parent
            df = lookup(
                df,
                marts[parent_table].select(join_key, struct("*").alias("parent")),
                join_key,
            )
        failed_df = df.filter(self.condition).select(
            lit(self.name), lit(self.table), row_json
        )
        return failed_df.toDF("rule", "table_name", "row")


DEFAULT_RULES = (
    RowRule(
        "unexpected_status",
        "fact_subscriptions",
        f"status not in ('ACTIVE', '{CHURNED}')",
    ),
    RowRule("ends_before_start", "fact_subscriptions", "effective_end < start_date"),
    RowRule("paid_without_amount", "fact_invoices", "is_paid and amount is null"),
    RowRule(
        "billed_outside_term",
        "fact_invoices",
        "period_start < parent.start_date or period_start >= parent.effective_end",
        ("fact_subscriptions", "subscription_id"),
    ),
    RowRule(
        "active_before_signup",
        "fact_user_activity",
        "activity_date < parent.signup_date",
        ("dim_users", "user_id"),
    ),
)


def publish_if_valid(
    warehouse: Warehouse,
    target: TableStore,
    rules: Sequence[RowRule] = DEFAULT_RULES,
    max_failure_rate: float = DEFAULT_LIMIT,
) -> DataFrame:
    """Write the marts as drafts, and promote them if no rule exceeds ``max_failure_rate`` on its mart's rows.

    Failing rows are always written to ``failed_rows`` and also remain in the marts. Rejected drafts are left in
    ``target`` for inspection. Returns ``rule``, ``table_name``, ``n_rows``, ``n_failed``, ``passed`` and ``published``.
    """

    def write_draft(name: str) -> str:
        return target.draft(name, *stored_form(name, warehouse.table(name)))

    drafts: dict[str, str] = {}
    for names in BUILD_ORDER:
        drafts |= for_each_table(target.spark, names, write_draft, "write")
        warehouse = warehouse.using({name: target.read(drafts[name]) for name in names})
    marts = warehouse.tables(drafts)

    failed_df = target.write(
        FAILED_ROWS_TABLE, union_all(rule.failing_rows(marts) for rule in rules)
    )
    n_failed = dict.fromkeys((rule.name for rule in rules), 0) | dict(
        failed_df.groupBy("rule").count().collect()
    )
    n_rows = {name: marts[name].count() for name in {rule.table for rule in rules}}
    passed = {
        rule.name: n_failed[rule.name]
        <= Fraction(str(max_failure_rate)) * n_rows[rule.table]
        for rule in rules
    }
    if published := all(passed.values()):
        for name, draft in drafts.items():
            target.promote(draft, name)

    rule_results = (
        {
            "rule": rule.name,
            "table_name": rule.table,
            "n_rows": lit(n_rows[rule.table]).cast("long"),
            "n_failed": lit(n_failed[rule.name]).cast("long"),
            "passed": passed[rule.name],
            "published": published,
        }
        for rule in rules
    )
    return target.spark.range(1).select(explode_records(rule_results))
