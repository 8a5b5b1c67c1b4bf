"""BPE merges implemented as a fold, using Spark's higher-order functions and a literal rank map.

A word is an array of slots, one per token plus a sentinel at each end. Each slot packs three fields into an integer:
the rank of merging its token with the next, its position, and its token id. The minimum slot is therefore the leftmost
merge with the lowest rank. Each step of the fold applies that merge and looks up only the two affected ranks.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    call_function,
    coalesce,
    concat,
    decode,
    from_json,
    get,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    split,
    transform,
    when,
)

from marquee.llm.frames import bind

# Every step of the fold copies the word, so longer words fall back to merge_long_word.
MAX_SQL_MERGE_BYTES = 256

_NUM_BUCKETS = 10_007
_RANK_BITS = 20
_NO_RANK = (1 << _RANK_BITS) - 1


def build_rank_map(ranks: Mapping[bytes, int]) -> Column:
    """Build a literal that maps a pair of token ids to their merge rank.

    A token always forms through the same merges as it does in isolation, so it needs one entry, not one per split.
    Spark map lookups are linear scans, so the literal is a hash table: an array of small maps.
    """
    if max(ranks.values()) >= _NO_RANK:
        raise ValueError(f"ranks must be less than {_NO_RANK}")
    buckets: list[dict[int, int]] = [{} for _ in range(_NUM_BUCKETS)]
    for token, rank in ranks.items():
        if len(pair := merge_long_word(token, ranks, longest=len(token) - 1)) == 2:
            key = pair[0] << _RANK_BITS | pair[1]
            buckets[key % _NUM_BUCKETS][key] = rank
    # The optimiser constant-folds this, whereas one expression per entry would take minutes to analyse.
    parsed = from_json(
        lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string, bigint>>"
    )
    return parsed.cast("array<map<bigint, bigint>>")


def build_byte_id_lookup(ranks: Mapping[bytes, int]) -> Column:
    """Build a literal array of token ids, indexed by byte value."""
    return from_json(
        lit(json.dumps([ranks[bytes([byte])] for byte in range(256)])), "array<bigint>"
    )


def merge_word(word: Column, byte_ids: Column, rank_map: Column) -> Column:
    """Return the token ids of a non-empty binary ``word``.

    ``byte_ids`` comes from :func:`build_byte_id_lookup`, and ``rank_map`` is a bound :func:`build_rank_map` result.
    """

    def with_rank(slot: Column, left_id: Column, right_id: Column) -> Column:
        key = shiftleft(left_id, _RANK_BITS).bitwiseOR(right_id)
        rank = get(rank_map, (key % _NUM_BUCKETS).cast("int"))[key]
        return shiftleft(coalesce(rank, lit(_NO_RANK)), 2 * _RANK_BITS).bitwiseOR(slot)

    def init_slots(ids: Column) -> Column:
        return transform(
            ids,
            lambda x, i: with_rank(
                shiftleft(i, _RANK_BITS).bitwiseOR(x), x, get(ids, i + 1)
            ),
        )

    def merge_at(slots: Column, index: Column) -> Column:
        before = get(slots, index - 1)
        current = get(slots, index)
        after = get(slots, index + 2)
        new_id = shiftright(current, 2 * _RANK_BITS)
        updated_slots = array(
            with_rank(
                before.bitwiseAND(_NO_RANK << _RANK_BITS | _NO_RANK),
                before.bitwiseAND(_NO_RANK),
                new_id,
            ),
            with_rank(
                current.bitwiseAND(_NO_RANK << _RANK_BITS).bitwiseOR(new_id),
                new_id,
                after.bitwiseAND(_NO_RANK),
            ),
        )
        merged_slots = concat(
            F.slice(slots, 1, index - 1),
            updated_slots,
            F.slice(slots, index + 3, size(slots)),
        )
        # When no merges remain, the minimum slot is the leading sentinel.
        return when(index == 0, slots).otherwise(merged_slots)

    def merge_step(slots: Column, _: Column) -> Column:
        min_index = (
            call_function("array_position", slots, array_min(slots)).cast("int") - 1
        )
        return bind(min_index, lambda index: merge_at(slots, index))

    def extract_ids(slots: Column) -> Column:
        return transform(
            F.slice(slots, 2, size(slots) - 2),
            lambda slot: slot.bitwiseAND(_NO_RANK).cast("int"),
        )

    byte_chars = split(decode(word, "ISO-8859-1"), "")
    sentinel = array(lit(_NO_RANK).cast("bigint"))
    ids = concat(
        sentinel,
        transform(byte_chars, lambda char: get(byte_ids, F.ascii(char))),
        sentinel,
    )
    return aggregate(
        array_repeat(lit(0), length(word) - 1),
        bind(ids, init_slots),
        merge_step,
        extract_ids,
    )


def merge_long_word(
    word: bytes, ranks: Mapping[bytes, int], longest: float = math.inf
) -> list[int]:
    """Compute the same ids as :func:`merge_word` in O(n log n), using a linked list of tokens and a heap of merges.

    Merges that would produce a token of more than ``longest`` bytes are skipped.
    """
    ends = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    merge_heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < len(word):
            end = ends[ends[start]]
            if (
                end - start <= longest
                and (rank := ranks.get(word[start:end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, end))

    for start in range(len(word)):
        push_candidate(start)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        if start < (middle := ends[start]) < end and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
