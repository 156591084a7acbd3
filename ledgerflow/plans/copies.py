"""Copies of the ledger: finished business moved to an archive, and one safe to share."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import DEFAULT_RULES, LedgerRules
from ledgerflow.functions.expressions import has_prefix, period_literal
from ledgerflow.operators import predicates as P
from ledgerflow.operators.components import linked_groups
from ledgerflow.operators.skew import hot_keys, spread_join
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.schemas import TABLE_FILES
from ledgerflow.sources.tables import Ledger, scan_transactions

HIDDEN = "***"


def archive_groups(ledger: Ledger, before: str, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Which transactions can leave the live ledger: ``txn_id, group_id, archived``.

    Transactions that share a document, also through others, stay together.  A group is
    archived if everything in it is finished and was paid before ``before``.  A charge is
    finished once it is settled, another transaction once its entries add up to 0.
    """
    ensure_checkpoint_dir(ledger.transactions.sparkSession)
    known = ledger.transactions.select("txn_id")
    members = ledger.entries.select("document_id", "txn_id").join(known, "txn_id", "left_semi").checkpoint()
    heads = members.groupBy("document_id").agg(F.min("txn_id").alias("b"))
    links = spread_join(members.withColumnRenamed("txn_id", "a"), heads, "document_id", "inner", hot_keys(members, "document_id"), ["a"])
    groups = linked_groups(links.select("a", "b")).withColumnRenamed("id", "txn_id")

    credit = F.col("credit")
    sums = ledger.entries.groupBy("txn_id").agg(
        F.sum(credit).alias("left"), F.sum(F.when(P.is_final_counterpart(rules), credit)).alias("settled")
    )
    terms = ledger.charges.select("txn_id", F.lit(True).alias("charged"), "amount")
    zero = F.lit(0)
    settled = F.coalesce(F.col("amount") <= F.coalesce("settled", zero), F.lit(False))
    unused = ~F.coalesce(has_prefix("txn_code", rules.charge_prefix), F.lit(False)) & (F.coalesce("left", zero) == 0)
    recent = F.coalesce(F.col("paid_at") >= period_literal(before), F.lit(False))
    states = ledger.transactions.join(terms, "txn_id", "left").join(sums, "txn_id", "left").join(groups, "txn_id", "left").select(
        "txn_id",
        F.coalesce("group_id", "txn_id").alias("group_id"),
        (F.when(F.col("charged").isNotNull(), settled).otherwise(unused) & ~recent).alias("done"),
    ).checkpoint()
    done = states.groupBy("group_id").agg(F.min("done").alias("archived"))
    return spread_join(states, done, "group_id", "inner", hot_keys(states, "group_id"), ["txn_id"]).select("txn_id", "group_id", "archived")


def archive_ledger(ledger: Ledger, target: str, before: str, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Write the ledger in two parts, ``<target>/live`` and ``<target>/archived``.

    Either part holds transactions and entries as the loaders expect them, so every report
    runs on it, and the reports of both parts add up to those of the whole.  Each row lands
    in one part.  Entries follow their document; those of a document without any known
    transaction stay live.  ``target`` is a new folder.  Returns ``archive_groups``.
    """
    groups = archive_groups(ledger, before, rules).checkpoint()
    gone = groups.where("archived").select("txn_id")
    documents = ledger.entries.select("document_id", "txn_id").join(gone, "txn_id", "left_semi").select("document_id")
    for table, rows, moved, key in (
        ("fin_transactions", ledger.transactions, gone, "txn_id"), ("journal_entries", ledger.entries, documents, "document_id"),
    ):
        # Kept, so that the table is shuffled once for both parts.
        marked = rows.join(moved.distinct().withColumn("moved", F.lit(True)), key, "left").persist(StorageLevel.MEMORY_AND_DISK)
        for part, chosen in (("live", F.col("moved").isNull()), ("archived", F.col("moved"))):
            marked.where(chosen).select(rows.columns).write.mode("errorifexists").parquet(f"{target}/{part}/{table}.parquet")
        marked.unpersist()
    return groups


def _in_word(char: str) -> bool:
    return unicodedata.category(char)[0] in "LM" or unicodedata.category(char) == "Nd"


class _Marks(dict):
    """For ``str.translate``: "w" for each character of a word and "-" for others; each
    character's category is looked up once."""

    def __missing__(self, code: int) -> str:
        self[code] = "w" if _in_word(chr(code)) else "-"
        return self[code]


_MARKS = _Marks()


def split_title(text: str) -> list[str]:
    """``text`` cut where words begin and end; a word is an unbroken run of letters,
    combining marks and digits.  Joined, the parts are the text again."""
    return [text[m.start() : m.end()] for m in re.finditer("w+|-+", text.translate(_MARKS))]


@lru_cache(1 << 16)
def same_word(word: str) -> str:
    """One form for all spellings of a word that differ in case or composition."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", word).casefold())


@F.pandas_udf(T.ArrayType(T.StringType()))
def title_words(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The different words of each text, in the form of ``same_word``."""
    def words(text: str) -> list[str]:
        return list({same_word(text[m.start() : m.end()]) for m in re.finditer("w+", text.translate(_MARKS))})

    for batch in texts:
        yield batch.map(lambda t: words(t) if t else [])


@F.pandas_udf(T.StringType())
def hide_words(texts: pd.Series, hidden: pd.Series) -> pd.Series:
    """The texts with the given words replaced; all else stays as it is."""
    out = []
    for text, words in zip(texts, hidden):
        known = set() if words is None else set(words)
        out.append("".join(HIDDEN if same_word(p) in known else p for p in split_title(text)) if text and known else text)
    return pd.Series(out, dtype=object)


def keyed_name(value: Column, secret: str, kind: str) -> Column:
    """A pseudonym that only the holder of the secret can compute; NULL stays NULL."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), value), 256)
    return F.concat(F.lit(f"{kind}-"), F.substring(F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256), 1, 40))


def share_ledger(spark: SparkSession, ledger: Ledger, target: str, secret: str) -> DataFrame:
    """Write a copy of the six tables without names, payer accounts and student numbers.

    A payer account has one pseudonym in all tables, so reports over the copy have the
    totals of the original.  In transfer titles, every word that is part of a person's name
    or a student number becomes ``***``.  Ids, amounts, dates and entry texts stay.
    ``target`` is a new folder; keep ``secret`` apart from it, and use it again where later
    copies have to match.  Returns the copied transactions.
    """
    account = F.col("account_symbol")
    payers = ledger.transactions.select(account).unionByName(ledger.accounts.select(account)).where(account.isNotNull()).distinct()
    payers = payers.withColumn("pseudonym", keyed_name(account, secret, "payer"))

    def without_payers(df: DataFrame, spread_by: list[str]) -> DataFrame:
        joined = spread_join(df, payers, "account_symbol", "left", hot_keys(df, "account_symbol"), spread_by)
        return joined.withColumn("account_symbol", F.coalesce("pseudonym", "account_symbol")).select(df.columns)

    names = [ledger.persons.select(F.col(c).alias("name")) for c in ("last_name", "first_name")]
    names = names[0].unionByName(names[1]).unionByName(ledger.students.select(F.col("index_no").alias("name"))).distinct()
    telling = names.select(F.explode(title_words("name")).alias("word")).distinct()
    words = ledger.transactions.where("description is not null").select("txn_id", F.explode(title_words("description")).alias("word"))
    words = words.persist(StorageLevel.MEMORY_AND_DISK)  # read for the frequent words and again for the join
    found = spread_join(words, telling, "word", "inner", hot_keys(words, "word"), ["txn_id"])
    found = found.groupBy("txn_id").agg(F.collect_set("word").alias("hidden"))
    titled = ledger.transactions.join(found, "txn_id", "left").withColumn("description", hide_words("description", "hidden"))

    pseudonym = keyed_name(account, secret, "payer")
    copies = {
        "transactions": titled.withColumn("account_symbol", pseudonym).select(ledger.transactions.columns),
        "entries": without_payers(ledger.entries, ["txn_id", "document_id"]),
        "accounts": ledger.accounts.withColumns({"account_symbol": pseudonym, "account_name": F.when(F.col("account_name").isNotNull(), pseudonym)}),
        "persons": ledger.persons.withColumns({c: F.when(F.col(c).isNotNull(), F.lit(HIDDEN)) for c in ("last_name", "first_name")}),
        "students": ledger.students.withColumn("index_no", keyed_name(F.col("index_no"), secret, "student")),
        "fee_proposals": without_payers(ledger.fee_proposals, ["proposal_id"]),
    }
    for role, copy in copies.items():
        copy.write.mode("errorifexists").parquet(f"{target}/{TABLE_FILES[role]}.parquet")
    words.unpersist()
    return scan_transactions(spark, target)
