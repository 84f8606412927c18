"""Find damaged records of web archives by comparing hash trees of two copies.

The records of an archive file, ordered by offset, are the leaves of a tree in
which every node hashes a range of up to ``FANOUT`` children. Files whose roots
agree are intact. Of the others only the branches that differ are followed down
to the records, so an audit reads little more than the roots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.store import stored

FANOUT = 16


def warc_record(url: Column, body: Column, record_id: Column, captured_at: Column | None = None) -> Column:
    """Bytes of a WARC resource record; null values count as empty, an unknown time as the start of 1970."""
    body = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    date = F.lit("1970-01-01T00:00:00Z") if captured_at is None else F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:"),
                    F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">\r\nWARC-Date: "), date,
                    F.lit("\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def record_hashes(records: DataFrame) -> DataFrame:
    """``file``, ``node`` (the offset), ``key`` and ``hash`` of every record.

    ``records`` has ``file``, ``record`` and either or both of ``offset`` and
    ``record_id``. Offsets that aren't given follow from the lengths of the records in
    the order of their ids. The id, if given, is what two copies of a record are
    matched by, else the offset. Only hashes and lengths are moved, never records.
    """
    hashed = records.select("file", *[F.col(c) for c in ("offset", "record_id") if c in records.columns],
                            F.coalesce(F.octet_length("record"), F.lit(0)).alias("size"),
                            F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))
    if "offset" not in records.columns:
        before = Window.partitionBy("file").orderBy("record_id").rowsBetween(Window.unboundedPreceding, -1)
        hashed = hashed.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    key = "record_id" if "record_id" in records.columns else "offset"
    return stored(hashed.where("file is not null and offset is not null").select(
        "file", F.col("offset").cast("long").alias("node"), F.col(key).cast("string").alias("key"), "hash"), "record-hashes")


def hash_tree(records: DataFrame, range_bytes: int = 1 << 16) -> list[DataFrame]:
    """Levels of the trees over ``records`` (see ``record_hashes``), leaves first.

    Each level has ``file``, ``node`` and ``hash``. Leaves are records, their
    nodes the offsets; above them come ranges of ``range_bytes`` offsets, then
    ranges ``FANOUT`` times as long each, up to one root a file. A range's hash
    covers where its parts begin, so moved records show. A null record hashes as
    empty; rows without a file or offset are left out, repeated rows count.
    """
    level = record_hashes(records)
    levels, width = [level], range_bytes
    while True:
        level = stored(level.groupBy("file", F.floor(F.col("node") / width).alias("parent"))
                       .agg(F.sha2(F.array_join(F.transform(
                           F.array_sort(F.collect_list(F.struct("node", "hash"))), lambda x: F.concat_ws(":", x["node"].cast("string"), x["hash"])), ","), 256).alias("hash"))
                       .withColumnRenamed("parent", "node"), "range-hashes")
        levels.append(level)
        if level.where("node > 0").isEmpty():
            return levels
        width = FANOUT


def audit_copies(records: DataFrame, copies: DataFrame, range_bytes: int = 1 << 16) -> DataFrame:
    """Records that differ between two copies of the same archive files.

    Columns: ``file``, ``offset`` and ``damage``: ``changed``, ``missing`` (only
    in ``records``) or ``added`` (only in ``copies``). Copies that agree give no
    rows. With record ids, a record that only moved, because one before it was lost
    for example, is no damage. See ``record_hashes`` for the columns and for nulls.
    """
    ours, theirs = hash_tree(records, range_bytes), hash_tree(copies, range_bytes)
    while len(ours) < len(theirs):  # a file that grew has more levels; lift the other's roots
        ours.append(_lift(ours[-1]))
    while len(theirs) < len(ours):
        theirs.append(_lift(theirs[-1]))
    suspects = None
    for depth in range(len(ours) - 1, -1, -1):
        a, b = ours[depth], theirs[depth]
        if suspects is not None:
            parent = F.floor(F.col("node") / (range_bytes if depth == 0 else FANOUT))
            a, b = (x.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi") for x in (a, b))
        match = ["file", "node" if depth else "key"]
        a, b = (x.groupBy(*match).agg(F.sort_array(F.collect_list("hash")).alias(side), *([] if depth else [F.min("node").alias(f"{side}_at")]))
                for x, side in ((a, "ours"), (b, "theirs")))
        both = a.join(b, match, "full").where("not ours <=> theirs")
        if depth:
            suspects = stored(both.select("file", F.col("node").alias("parent")), "suspect-ranges")
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return both.select("file", F.coalesce("ours_at", "theirs_at").alias("offset"), damage.alias("damage"))


def _lift(roots: DataFrame) -> DataFrame:
    return roots.select("file", "node", F.sha2("hash", 256).alias("hash"))
