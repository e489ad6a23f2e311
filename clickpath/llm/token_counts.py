"""Exact token counts from a finite-state transducer, without materializing the tokens.

Texts are split into chunks at arbitrary characters, and the chunks of a long text are distributed
across the cluster. Each chunk becomes a *state map* from any entry state of the transducer to its
exit state and the number of tokens emitted. Maps compose associatively, so a prefix scan over a
text's maps gives the count at the end of every chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice, repeat
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    left,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    struct,
)

from clickpath.llm import arrays
from clickpath.llm.columns import KEY_TYPE, valid_utf8_text, row_key
from clickpath.llm.runtime import Batches, Columns, map_batches
from clickpath.llm.transducer import State, Transducer

T = TypeVar("T")

_STATE_TYPE = f"struct<{', '.join(f'{name}: string' for name in State._fields)}>"
_MAP_TYPE = f"struct<head: string, tokens: long, exit: {_STATE_TYPE}>"
_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 10_000

_task_transducer = lru_cache(maxsize=1)(Transducer)


class StateMap(NamedTuple):
    """A chunk's state transition function, represented without enumerating the states.

    All entry states converge after ``head``. The rest of the chunk emits ``tokens`` tokens and ends
    in ``exit``. If the states never converge, ``head`` is the whole chunk and ``exit`` is None.
    """

    head: str
    tokens: int = 0
    exit: State | None = None

    @classmethod
    def of(cls, machine: Transducer, chunk: str) -> StateMap:
        """Build the state map for one chunk."""
        if (reset_pos := machine.first_reset(chunk)) is None:
            return cls(chunk)
        state, n_tokens = machine.run(State(), chunk[reset_pos:])
        return cls(chunk[:reset_pos], n_tokens, state)

    def apply(self, machine: Transducer, entry_state: State) -> tuple[State, int]:
        """Return the exit state and the number of tokens emitted for ``entry_state``."""
        state, n_tokens = machine.run(entry_state, self.head)
        if self.exit is None:
            return state, n_tokens
        return self.exit, n_tokens + machine.finish(state) + self.tokens


def compose(machine: Transducer, first: StateMap, second: StateMap) -> StateMap:
    """Compose the state maps of two consecutive chunks."""
    if first.exit is None:
        return second._replace(head=first.head + second.head)
    state, n_tokens = second.apply(machine, first.exit)
    return StateMap(first.head, first.tokens + n_tokens, state)


def prefix_scan(items: Sequence[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive Brent-Kung prefix scan, with linear work and logarithmic depth."""
    scanned = list(items)
    if len(items) > 1:
        scanned[1::2] = prefix_scan(
            list(map(combine, items[::2], items[1::2])), combine
        )
        scanned[2::2] = map(combine, scanned[1::2], items[2::2])
    return scanned


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 16_384
) -> DataFrame:
    """Count each text's byte-level BPE tokens, without adding special tokens.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens``: the token count if the text
    ended after each chunk, useful for truncating to a token budget. A special token's string counts
    as that token. Null and empty texts count as 0. Every row gets a result, even with a null or
    duplicate id. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(row_key().alias("key"), valid_utf8_text().alias("text"))
    first_chunk = left("text", lit(chunk_chars))
    first_df = texts.select("key", lit(0).alias("place"), first_chunk.alias("chunk"))
    all_chunks = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    remaining_df = (
        texts.filter(octet_length("text") > chunk_chars)
        .select("key", posexplode_outer(all_chunks).alias("place", "chunk"))
        .filter("place > 0")
        .repartition("key", "place", spark_partition_id())
    )
    schema = f"key {KEY_TYPE}, place int, n_bytes long, map {_MAP_TYPE}"
    state_maps = map_batches(
        first_df.unionByName(remaining_df), _map_chunks, schema, path=tokenizer_path
    )
    maps_by_doc = state_maps.groupBy("key").agg(
        sort_array(collect_set(struct("place", "n_bytes", "map"))).alias("chunks"),
        count_if(col("place") == 0).alias("copies"),
    )
    schema = "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<long>"
    return map_batches(maps_by_doc, _scan_maps, schema, path=tokenizer_path)


def _map_chunks(batches: Batches, path: str) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "chunk", _BATCH_BYTES):
        machine, bounds = (
            _task_transducer(path),
            arrays.flatten_bytes(batch["chunk"])[1],
        )
        state_maps = [
            StateMap.of(machine, chunk) for chunk in batch["chunk"].to_pylist()
        ]
        yield batch["key"], batch["place"], bounds[1:] - bounds[:-1], state_maps


def _scan_maps(batches: Batches, path: str) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for doc in batch.to_pylist()
        for row in repeat(
            _count_document_tokens(_task_transducer(path), doc), doc["copies"]
        )
    )
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield list(zip(*batch_rows))


def _count_document_tokens(machine: Transducer, doc: dict) -> tuple:
    state_maps = [
        StateMap(
            fields["head"], fields["tokens"], fields["exit"] and State(**fields["exit"])
        )
        for fields in (chunk["map"] for chunk in doc["chunks"])
    ]
    # Prepend the start state so every prefix is a constant map, even if the text has no reset.
    prefixes = prefix_scan(
        [StateMap("", 0, State()), *state_maps], partial(compose, machine)
    )
    counts = [prefix.tokens + machine.finish(prefix.exit) for prefix in prefixes[1:]]
    n_bytes = sum(chunk["n_bytes"] for chunk in doc["chunks"])
    return doc["key"]["doc_id"], n_bytes, counts[-1], counts
