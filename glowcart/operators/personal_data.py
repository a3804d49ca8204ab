"""Where a member's data lies: every table and log that names them, by id column or inside text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables that name members in a user_id column, and the text columns of those that do it inside text.
ID_TABLES = ("members", "member_changes", "lake_events", "purchase_history")
TEXT_TABLES = {"bus_messages": ["msg_key", "payload"], "access_logs": ["line"], "load_requests": ["url"],
               "search_requests": ["text"], "dead_letters": ["payload"]}

# A whole run of digits that is a number as it would be printed, so without leading zeros.
WHOLE_NUMBER = r"(?<![0-9])(?:0|[1-9][0-9]{0,18})(?![0-9])"


def locate_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Per member and table, the number of records that name the member; pairs without any have no row.

    ``tables`` maps the names in ``ID_TABLES`` and ``TEXT_TABLES`` to their rows. Members are all who occur in ``members`` or
    ``member_changes``, closed accounts included. In text, any whole run of digits equal to an id names its member, also in
    broken messages. Numbers outside the range of known ids are left out inside the scan, and the rest are
    counted before they are matched with members, so long texts and frequent numbers cost little to shuffle.
    """
    users = tables["members"].select("user_id").union(tables["member_changes"].select("user_id")).distinct()
    least, greatest = users.agg(F.min("user_id"), F.max("user_id")).first()

    def counted(name: str, ids: DataFrame) -> DataFrame:
        return ids.groupBy("user_id").agg(F.count("*").alias("records")).select("user_id", F.lit(name).alias("source"), "records")

    found = [counted(name, tables[name].select("user_id")) for name in ID_TABLES]
    for name, columns in TEXT_TABLES.items():
        numbers = F.regexp_extract_all(F.concat_ws("\n", *columns), F.lit(WHOLE_NUMBER), F.lit(0))
        ids = F.array_distinct(F.transform(numbers, lambda n: n.try_cast("bigint")))
        known = F.filter(ids, lambda i: i.between(F.lit(least), F.lit(greatest)))
        found.append(counted(name, tables[name].select(F.explode(known).alias("user_id"))))
    records = found[0]
    for more in found[1:]:
        records = records.union(more)
    return records.join(users, "user_id", "left_semi")


def _in_text(name: str, columns: list[str]) -> str:
    text = f"concat_ws(chr(10), {', '.join(columns)})"
    return (f"SELECT '{name}' AS source, unnest(list_distinct(regexp_extract_all({text}, '[0-9]+'))) AS id FROM {name}")


LOCATE_MEMBERS_SQL = f"""
WITH u AS (SELECT user_id FROM members UNION SELECT user_id FROM member_changes),
n AS ({' UNION ALL '.join([f"SELECT '{t}' AS source, user_id::VARCHAR AS id FROM {t}" for t in ID_TABLES]
                          + [_in_text(t, columns) for t, columns in TEXT_TABLES.items()])})
SELECT u.user_id, n.source, count(*)::BIGINT AS records FROM u JOIN n ON n.id = u.user_id::VARCHAR GROUP BY 1, 2
"""
