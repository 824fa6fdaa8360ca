"""People and companies that are registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.functions.values import trimmed
from bosun.operators.components import components
from bosun.operators.pairs import group_pairs
from bosun.sources.storage import written

PHONE_DIGITS = 11


def _contact(value: Column) -> Column:
    text = F.lower(trimmed(value))
    return F.when(text != "", text)


def duplicate_registrations(registrations: DataFrame, keys: tuple[str, ...] = ("customer_id",), edits: int = 2) -> DataFrame:
    """Groups of registrations that belong to one customer.

    Two registrations match if they share a tax id, email or phone and their
    names are at most ``edits`` letters apart. Case and outer white space don't
    count, accents do; phones compare by their last eleven digits; missing or
    blank contacts are never shared. Matches chain. Returns the ``keys`` of each
    registration in a group of two or more, the group's smallest keys as
    ``master_id`` and, for further keys, ``master_<key>``, and the group's size
    as ``registrations``.

    Registrations meet only under a shared contact, and there each different
    name counts once, however many registrations have it.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = [F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("tax id", _contact(F.col("tax_id"))), ("email", _contact(F.col("email"))),
        ("phone", F.when(digits != "", F.right(digits, F.lit(PHONE_DIGITS)))))]
    node = F.struct(*keys)
    held = written(registrations.select(node.alias("node"), F.coalesce(F.lower(trimmed(F.col("legal_name"))), F.lit("")).alias("name"),
                                        F.explode(F.array(*contacts)).alias("contact")).where("contact.value IS NOT NULL"), "contacts")
    # The smallest registration of each contact and name stands for all of them.
    firsts = held.groupBy("contact", "name").agg(F.min("node").alias("first"))
    same_name = held.join(firsts, ["contact", "name"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    close = group_pairs(firsts.select("contact", F.struct("name", "first").alias("item")), ["contact"], "item").where(
        F.levenshtein("a.name", "b.name", edits) >= 0).select("a.first", F.col("b.first").alias("b")).withColumnRenamed("first", "a")
    groups = written(components(same_name.union(close)), "registration-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("registrations")).where("registrations > 1")
    masters = [F.col(f"component.{key}").alias("master_id" if at == 0 else f"master_{key}") for at, key in enumerate(keys)]
    return groups.join(sizes, "component").select("node.*", *masters, "registrations")
