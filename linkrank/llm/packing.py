"""Packing documents into training sequences of several permitted lengths.

Documents are dealt into shards of bounded size by a hash, and each shard is packed
on its own: longest first, each piece into the fullest open sequence it fits.  Where
none fits, all permitted lengths compete: each is filled on trial with the longest
pieces still to come, and the one that costs least per word placed is opened.  At the
end each sequence is cut to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import word_count

#: Permitted sequence lengths and what one sequence of that length costs to train on:
#: its length, and a part for attention that grows with the square.
LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_DOCUMENTS = 50_000


def length_cost(length: int) -> float:
    return length * (1 + length / 65_536)


def best_fit(sizes: Sequence[int], lengths: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes``, given longest first; return each piece's sequence and offset, and the sequences' lengths.

    Open sequences are kept by their free space, and a bit set of the spaces in use
    finds the smallest one that is large enough.  Another holds the sizes still to come.
    """
    lengths = sorted(lengths)
    free: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    in_use, filled, opened = 0, [], []
    places, offsets = [], []
    to_come = [0] * (lengths[-1] + 1)
    for size in sizes:
        to_come[size] += 1
    ahead = sum(1 << size for size, count in enumerate(to_come) if count)

    def filled_with(room: int) -> int:
        """Words of the pieces to come that go into ``room``, the longest first."""
        total, most = 0, room
        while room and (fits := ahead & ((2 << min(room, most)) - 1)):
            size = fits.bit_length() - 1
            times = min(to_come[size], room // size)
            total, room, most = total + times * size, room - times * size, size - 1
            if not most:
                break
        return total

    for size in sizes:
        to_come[size] -= 1
        if not to_come[size]:
            ahead ^= 1 << size
        above = in_use >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            place = free[room].pop()
            if not free[room]:
                in_use ^= 1 << room
        else:
            room = min((x for x in lengths if x >= size), key=lambda x: length_cost(x) / (size + filled_with(x - size)))
            place = len(filled)
            filled.append(0)
            opened.append(room)
        places.append(place)
        offsets.append(filled[place])
        filled[place] += size
        room -= size
        if room:
            free[room].append(place)
            in_use |= 1 << room
    return places, offsets, [next(x for x in lengths if x >= used) for used in filled]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Place every word of every document in a training sequence; one row per piece.

    ``docs`` has ``doc_id`` and ``text``; each document ends with one end mark, which
    takes a place like a word, so a null or empty text takes one place.  Documents
    longer than the longest permitted length are cut into full pieces and a rest.
    Returns ``doc_id``, ``piece`` (from 0), ``first_word``, ``n_words`` (the end mark
    counted), ``sequence`` (a string that names the sequence), ``offset`` of the piece
    in it and the sequence's ``length``.  A row that ``docs`` holds twice is packed twice.
    """
    longest = max(lengths)
    places = docs.select("doc_id", (word_count("text") + 1).alias("size"), F.monotonically_increasing_id().alias("row"))
    pieces = places.select(
        "doc_id", "row", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / longest))).alias("piece")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece") * longest).alias("first_word"),
        F.least(F.lit(longest), F.col("size") - F.col("piece") * longest).cast("long").alias("n_words"),
        F.xxhash64("doc_id", "piece", "row").alias("deal"),
    )
    shards = max(1, -(-docs.count() // shard_documents))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["n_words", "doc_id", "piece", "deal"], ascending=[False, True, True, True])
        sequence, offset, length = best_fit(shard["n_words"].tolist(), lengths)
        name = f"{shard['shard'].iloc[0]}-" if len(shard) else ""
        return shard.assign(
            sequence=[f"{name}{i}" for i in sequence], offset=offset, length=[length[i] for i in sequence]
        )[["doc_id", "piece", "first_word", "n_words", "sequence", "offset", "length"]]

    return (
        pieces.withColumn("shard", F.pmod("deal", F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(
            pack,
            "doc_id long, piece long, first_word long, n_words long, sequence string, offset long, length long",
        )
    )
