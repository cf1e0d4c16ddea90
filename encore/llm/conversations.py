"""Repairs conversations: turns that are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Every row is kept (K), given the role that fits (R)
or deleted (D), and empty turns may be inserted (I).  The cheapest edits win.

The rows of a conversation are a sequence of symbols, one per role and fault.
Most conversations share long stretches of them, so frequent pairs of symbols
become rules, in rounds over all sequences (Re-Pair).  A rule has one transfer matrix: for
each state before and after it the least cost and the edits that reach it, kept as a rope of the
edits of its two halves.  Matrices are built once, from short rules to long
ones, and a conversation is then solved in as many steps as it has symbols left.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.llm.tables import hinted, stored

USER, ASSISTANT = "user", "assistant"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
ROUNDS, RULES = 5, 24  # rounds of pairing, and rules that each adds at most

_LAST = "([^\\x20\\x09-\\x0D])[\\x20\\x09-\\x0D]*\\z"  # the last character that is no white space
_ROLES = "sua?"  # initials; all other roles are "?"
_FIRST_RULE = 256
_PIECE = 10  # pieces of at most 2**10 rows
# Before anything, after the system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# Inserted turns that lead from one state to another, and from each state to a sound end.
_INSERTS = {(0, 2): 1, (0, 3): 2, (1, 2): 1, (1, 3): 2, (2, 3): 1, (3, 2): 1}
_ENDS = (0, 2, 1, 0)


def _edit_matrix(role: int, fault: int) -> dict:
    """{(state, next state): (cost, edits)} of one row and the turns inserted before it.

    Faults are 0 (sound), 1 (blank), 2 (duplicate) and 3 (truncated).
    """
    found = {}
    for before in _STATES:
        for ready in _STATES:
            inserts = 0 if before == ready else _INSERTS.get((before, ready))
            if inserts is None:
                continue
            edits = [(ready, DELETE, "D")]
            if fault not in (1, 2):
                extra = CUT_OFF if fault == 3 else 0
                fitting = 3 if ready == 2 else 2
                edits.append((fitting, REROLE + extra, "R"))
                if (ready, _ROLES[role]) in _NEXT:
                    edits.append((_NEXT[ready, _ROLES[role]], extra, "K"))
            for after, cost, edit in edits:
                option = (cost + INSERT * inserts, "I" * inserts + edit)
                found[before, after] = min(found.get((before, after), option), option)
    return found


def rope_text(rope: str | tuple) -> str:
    """The edits of a rope, which is text or a pair of ropes."""
    parts, left = [], [rope]
    while left:
        rope = left.pop()
        if isinstance(rope, tuple):
            left += reversed(rope)
        else:
            parts.append(rope)
    return "".join(parts)


def _product(a: dict, b: dict) -> dict:
    """The min-plus product of two transfer matrices.

    Edits of the same rows that lead to different states always differ before
    either ends, so ties are settled by the left halves.
    """
    found = {}
    for (before, middle), (cost, edits) in a.items():
        for after in _STATES:
            if (middle, after) in b:
                more, others = b[middle, after]
                known = found.get((before, after))
                if known is None or cost + more < known[0] or (
                    cost + more == known[0] and rope_text(edits) < rope_text(known[1][0])
                ):
                    found[before, after] = (cost + more, (edits, others))
    return found


def transfer_matrices(rules: list[str]) -> dict[str, dict]:
    """The matrix of every symbol; rule number k stands for the two symbols ``rules[k]``."""
    found = {chr(65 + 4 * r + f): _edit_matrix(r, f) for r in range(4) for f in range(4)}
    for k, (left, right) in enumerate(rules):
        found[chr(_FIRST_RULE + k)] = _product(found[left], found[right])
    return found


def shortened(symbols: str, rules: list[str]) -> str:
    for k, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(_FIRST_RULE + k))
    return symbols


def find_rules(sequences: DataFrame, rounds: int = ROUNDS, per_round: int = RULES) -> list[str]:
    """The pairs that become rules, counted over the column ``symbols`` weighted by ``n``.

    There are at most (16 + rounds * per_round)**2 different pairs, however many sequences.
    """
    rules: list[str] = []
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], rules: tuple = tuple(rules)) -> Iterator[pa.RecordBatch]:
            pairs: Counter = Counter()
            for batch in batches:
                for symbols, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    short = shortened(symbols, rules)
                    for pair in zip(short, short[1:]):
                        pairs["".join(pair)] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(pairs), pa.string()), pa.array(list(pairs.values()), pa.int64())], ["pair", "n"]
            )

        pairs = sequences.select("symbols", "n").mapInArrow(count, "pair string, n long")
        pairs = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        frequent = pairs.orderBy(F.desc("n"), "pair").limit(per_round).collect()
        if not frequent:
            break
        rules += [row.pair for row in frequent]
    return rules


def cheapest_edits(symbols: str, matrices: dict[str, dict]) -> tuple[int, str]:
    """The least cost and its edits; of equally cheap ones the least in ASCII order."""
    costs = [[INSERT * n for n in _ENDS]]
    for symbol in reversed(symbols):
        ahead = costs[-1]
        best = [1 << 60] * 4
        for (before, after), (cost, _) in matrices[symbol].items():
            best[before] = min(best[before], cost + ahead[after])
        costs.append(best)
    costs.reverse()
    state, edits = 0, []
    for symbol, now, ahead in zip(symbols, costs, costs[1:]):
        options = [
            (rope_text(rope), after)
            for (before, after), (cost, rope) in matrices[symbol].items()
            if before == state and cost + ahead[after] == now[state]
        ]
        text, state = min(options)
        edits.append(text)
    return costs[0][0], "".join(edits) + "I" * _ENDS[state]


def count_faults(symbols: str) -> tuple[int, int, int, int]:
    """Blank, duplicate and truncated rows, and neighbours in no legal order of roles."""
    faults = symbols.translate({65 + k: str(k % 4) for k in range(16)})
    roles = symbols.translate({65 + k: _ROLES[k // 4] for k in range(16)})
    legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
    return *(faults.count(k) for k in "123"), max(0, len(symbols) - 1) - legal


def _ordered_rows(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows in order, numbered.  One sort over all rows splits long conversations among tasks."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = conversations.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        filled(role).alias("role"), filled(text).alias("text"),
    )
    rows = rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return stored(rows.withColumn("number", F.monotonically_increasing_id()), "conversation-rows")


def _row_symbols(rows: DataFrame) -> DataFrame:
    """conv_id, number, turn and symbol of each row.  Its first fault counts."""
    rows = rows.select(
        "conv_id", "number", "turn", "role",
        F.md5(F.concat("role", F.lit("\n"), "text")).alias("mark"),
        F.regexp_extract("text", _LAST, 1).alias("last"),
    )
    first = rows.groupBy(F.col("conv_id").alias("id"), F.col("mark").alias("of")).agg(
        F.min("number").alias("first"), F.count("*").alias("n")
    )
    first = hinted(stored(first.where("n > 1").drop("n"), "conversation-repeats"))
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("of")), "left")
    initial = F.left("role", F.lit(1))
    place = sum(F.when(initial == name, k).otherwise(0) for k, name in enumerate("ua", 1))
    place = F.when(initial.isin("s", "u", "a"), place).otherwise(3)
    fault = (
        F.when(F.col("last") == "", 1)
        .when(F.col("number") > F.col("first"), 2)
        .when(~F.col("last").isin(".", "!", "?"), 3)
        .otherwise(0)
    )
    return rows.select("conv_id", "number", "turn", F.char(65 + 4 * place + fault).alias("symbol"))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of bounded number and size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 4096 or size > 8 << 20:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)


def _stream(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str) -> DataFrame:
    """Run a function over the rows of each partition in order; conv_id comes first in its results."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(function(row for b in batches for row in zip(*[c.to_pylist() for c in b.columns])), arrow)

    return rows.mapInArrow(run, schema)


def _together(rows: DataFrame, order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", order)


def _report(symbols: DataFrame) -> DataFrame:
    """Gaps, faults, cost and edits of each conversation."""
    listed = F.array_sort(F.collect_list(F.struct("number", "symbol")))
    pieces = symbols.groupBy("conv_id", F.shiftright("number", _PIECE).alias("piece")).agg(
        F.array_join(F.transform(listed, lambda row: row["symbol"]), "").alias("symbols"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("turns"),
    )
    pieces = stored(pieces, "conversation-pieces")
    rules = find_rules(pieces.groupBy("symbols").agg(F.count("*").alias("n")))
    matrices = transfer_matrices(rules)

    def solved(symbols: str) -> tuple:
        return *count_faults(symbols), *cheapest_edits(shortened(symbols, rules), matrices)

    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        solve = lru_cache(50_000)(solved)
        for conv_id, parts in groupby(rows, itemgetter(0)):
            symbols, turns, first, last = [], 0, None, None
            for _, piece, low, high, count in parts:
                symbols.append(piece)
                # Rows are in order of turn, so that neighbouring pieces share one turn at most.
                turns += count - (low is not None and low == last)
                first, last = low if first is None else first, high
            gaps = 0 if first is None else last - first + 1 - turns
            yield conv_id, gaps, *solve("".join(symbols))

    fields = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _stream(_together(pieces, "piece").drop("piece"), report, fields)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply the edits, which come as the first row of each conversation."""
    for conv_id, parts in groupby(rows, itemgetter(0)):
        edits = iter(next(parts)[3])
        place, initial = 0, ""
        for edit in edits:
            role = ASSISTANT if initial == "u" else USER
            text = ""
            if edit != "I":
                _, _, known, text = next(parts)
                role = known if edit == "K" else role
            if edit != "D":
                yield conv_id, place, role, text
                place, initial = place + 1, role[:1]


def repair_conversations(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired rows.

    The first table has a row per conversation: gaps (missing turn numbers), blank, duplicate and
    truncated rows (each counts once, for the first that holds), illegal
    neighbours, and the cost and audit (edits in order) of the cheapest repair.
    A rerole costs 2, a deletion 3, an insertion 2, and a truncated row that stays
    1.  Blank and duplicate rows must go.  Equally cheap repairs are settled by
    the audit that comes first in ASCII order.

    The second has conv_id, place (from 0), role and text, with the rows of a
    conversation together and in order.

    Rows are taken by turn, role and text.  Null turns come first and leave no
    gaps, null roles and texts are one blank, and rows without an id are one
    conversation.  Other columns are not read.  Texts are only streamed, but a
    task holds the audit of a whole conversation, a byte per row.
    """
    rows = _ordered_rows(conversations, conv_id, turn, role, text)
    report = stored(_report(_row_symbols(rows)), "conversation-report")
    edits = report.select("conv_id", F.lit(-1).cast("long").alias("number"), F.lit("").alias("role"), "audit")
    both = _together(edits.union(rows.select("conv_id", "number", "role", "text")), "number")
    return report, _stream(both, _edited, "place long, role string, text string")


def _hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, role, text in parts:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with a digest of each repaired conversation.

    The digest covers ``role:text`` of all rows, joined by line breaks.
    """
    report, repaired = repair_conversations(conversations)
    digests = _stream(repaired, _hashed, "repaired_sha256 string").withColumnRenamed("conv_id", "id")
    return report.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *report.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
