"""Views that join messages by request, salting skewed requests to spread them across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from logloom.functions.json import is_valid_json_object
from logloom.functions.text import quote_table_name, sql_string
from logloom.plans.entries import template_filter
from logloom.views.declaration import View

_REQUIRED_ROLES = ("start", "detail")


@dataclass(frozen=True)
class RequestView(View):
    """A view of every combination of a request's ``start``, ``detail`` and optional messages.

    ``select`` holds only the SELECT clause. A request with at least twice ``part_rows`` messages
    of one template is salted: those messages are distributed by a hash of entry_id, and its other
    messages are replicated for every salt value. Spark's skew join handling cannot do this, as it
    never splits the nullable side of an outer join. The list of skewed requests is broadcast; it
    has at most five rows per million messages.
    """

    part_rows: int = 100_000

    def _query(
        self, primary_table: str, related_table: str, table_columns: Sequence[str]
    ) -> str:
        message_queries = self._message_queries(
            primary_table, related_table, table_columns
        )
        ctes = {
            role: self._in_parts(role, query) for role, query in message_queries.items()
        }
        ctes = {"hot": self._hot_requests(related_table, table_columns), **ctes}
        cte_sql = ", ".join(f"{name} AS ({query})" for name, query in ctes.items())
        joined_roles = [role for role in self.messages if role != "start"]
        joins = (
            f"{'INNER' if role in _REQUIRED_ROLES else 'LEFT'} JOIN {role} USING (request_id, part)"
            for role in joined_roles
        )
        # Avoid broadcast joins: every side grows with the log, and size estimates are unreliable.
        select = self.select.replace(
            "SELECT", f"SELECT /*+ MERGE({', '.join(joined_roles)}) */", 1
        )
        return f"WITH {cte_sql} {select} FROM start {' '.join(joins)}"

    def _in_parts(self, role: str, query: str) -> str:
        """Build SQL that salts a role's messages, emitting one row per assigned ``part``."""
        return f"""
            SELECT /*+ BROADCAST(hot) */ message.*, explode(CASE
                WHEN parts IS NULL THEN array(0)
                WHEN largest = {sql_string(self.messages[role].template)}
                    THEN array(pmod(hash(entry_id), parts))
                ELSE sequence(0, parts - 1) END) AS part
            FROM ({query}) AS message LEFT JOIN hot ON hot.request_id = message.request_id"""

    def _hot_requests(self, table: str, table_columns: Sequence[str]) -> str:
        """Build SQL that finds skewed requests, with their most common template and salt count."""
        templates = [message.template for message in self.messages.values()]
        conditions = [
            "request_id IS NOT NULL",
            template_filter(templates, table_columns),
        ]
        # A salt bucket with only malformed messages of an optional role would appear unmatched.
        for role, message in self.messages.items():
            if role not in _REQUIRED_ROLES and message.readable_only:
                is_other_template = (
                    f"message_template != {sql_string(message.template)}"
                )
                conditions.append(
                    f"({is_other_template} OR {is_valid_json_object('properties_json')})"
                )
        template_counts = (
            f"struct(count_if(message_template = {literal}) AS size, {literal} AS template)"
            for literal in map(sql_string, templates)
        )
        return f"""
            SELECT request_id, most.template AS largest,
                   int(most.size DIV {self.part_rows}) AS parts
            FROM (SELECT request_id, greatest({", ".join(template_counts)}) AS most FROM {quote_table_name(table)}
                  WHERE {" AND ".join(conditions)} GROUP BY request_id)
            WHERE most.size >= {2 * self.part_rows}"""
