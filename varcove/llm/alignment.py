"""Alignment of two tokenizers' tokens, and how often their tokens go together in a corpus.

Both tokenizers cut the same bytes. Where tokens of both end together, they agree on a
place; these places cut a text into groups of tokens that cover the same bytes. They
are found by intersecting the two sorted lists of token ends: each end of the shorter list
is looked for in the longer one, in steps that double until they pass it, then by halving.
Neither tokenizer joins a visible character to a space after it, so texts are aligned by
their distinct units (see ``units``), each of them once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.llm.bpe import PATTERN
from varcove.llm.hashing import concatenated_ranges, lists
from varcove.llm.units import Units, kept_in_worker
from varcove.sources.tables import read_table
from varcove.workspace import materialize

MOST_UNITS = 250_000
TEXTS_AT_ONCE = 1_000
RUN = 500


def first_not_below(values: np.ndarray, start: np.ndarray, stop: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key the first place between its start and stop whose value is not below it.

    ``values`` ascend between each start and stop. All keys gallop at once: steps from the
    start double while the value there is below the key; halving ends the search.
    """
    low, step = start - 1, np.ones(len(keys), np.int64)  # values up to low are below the key
    going = np.flatnonzero(start < stop)
    while len(going):
        probe = low[going] + step[going]
        inside = probe < stop[going]
        going, probe = going[inside], probe[inside]
        below = values[probe] < keys[going]
        going = going[below]
        low[going] = probe[below]
        step[going] *= 2
    high = np.minimum(low + step, stop)
    while len(going := np.flatnonzero(high - low > 1)):
        middle = (low[going] + high[going]) // 2
        below = values[middle] < keys[going]
        low[going[below]], high[going[~below]] = middle[below], middle[~below]
    return high


def common_ends(a: np.ndarray, a_edges: np.ndarray, b: np.ndarray, b_edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the values that the k-th list of each have in common.

    The lists stand one after another between their edges. The shorter of two lists drives.
    """
    a_sizes, b_sizes = np.diff(a_edges), np.diff(b_edges)
    found = []
    for keys, edges, sizes, own, values, others in (
        (a, a_edges, a_sizes, a_sizes <= b_sizes, b, b_edges), (b, b_edges, b_sizes, b_sizes < a_sizes, a, a_edges),
    ):
        lists = np.flatnonzero(own)
        at = concatenated_ranges(edges[lists], sizes[lists])
        start, stop = (np.repeat(others[lists + i], sizes[lists]) for i in (0, 1))
        to = first_not_below(values, start, stop, keys[at])
        hit = to < stop
        hit[hit] = values[to[hit]] == keys[at[hit]]
        found.append((at[hit], to[hit]))
    in_a, in_b = np.append(found[0][0], found[1][1]), np.append(found[0][1], found[1][0])
    order = np.argsort(in_a, kind="stable")
    return in_a[order], in_b[order]


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_ranks(tokenizer: str) -> dict[bytes, int]:
    """Token ids by their bytes, from the JSON of a byte-level tokenizer whose ids follow its merges."""
    model, letters = json.loads(tokenizer)["model"], byte_letters()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError("the ids of the tokenizer do not follow its merges")
    return {bytes(letters[c] for c in token): model["vocab"][token] for token in [*letters, *merged]}


class Tokens:
    """The tokens of a vocabulary as bytes and as decimal numbers, and the encoding into them."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode = encode
        self.bytes, self.lengths, self.starts = self._laid_out(tokens)
        # After each number there is room for a separator.
        self.digits, self.widths, self.places = self._laid_out([b"%d," % i for i in range(len(tokens))])

    @staticmethod
    def _laid_out(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(p) for p in parts], np.int64)
        return np.frombuffer(b"".join(parts), np.uint8), lengths, np.cumsum(lengths) - lengths

    def spell(self, ids: np.ndarray) -> bytes:
        return self.bytes[concatenated_ranges(self.starts[ids], self.lengths[ids])].tobytes()


class Aligner:
    """Alignments of distinct units, by number; all that is known of a text follows from its units."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        import sentencepiece
        import tiktoken

        ranks = byte_level_ranks(tokenizer)
        a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        self.a = Tokens(lambda texts: [*map(a.encode_ordinary, texts)], a_bytes)
        b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        b_bytes = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        space = [b.piece_to_id("▁")]

        def encode_after_space(texts: list[str]) -> list[list[int]]:
            # It puts a space before a text itself, but not before an empty one.
            return [ids if len(t) > 1 else space for t, ids in zip(texts, b.encode([t[1:] for t in texts], num_threads=1))]

        self.b = Tokens(encode_after_space, b_bytes)
        self.forget()

    def forget(self) -> None:
        self.units = Units()
        self.groups: list[str] = []
        #: By unit: whether both tokenizers give its bytes back, and its numbers of A tokens, B tokens and links.
        self.sound, self.sizes = np.empty(0, bool), np.empty((0, 3), np.int64)
        self.links = np.empty(0, np.int64)  # A id * 2**32 + B id, unit by unit

    def _encode(self, units: list[str], edges: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Whether each unit is sound, and the ids and ends of the tokens on either side.

        ``edges`` are the byte offsets of the units laid end to end. Units are encoded many at
        once where no token can join them; a run that is not given back is encoded one by one.
        """
        alone = np.array([len(u) == 1 or u[1].isspace() or u[-1].isspace() for u in units])
        first = alone | np.append(True, alone[:-1])
        first[::RUN] = True
        while True:
            heads = np.append(np.flatnonzero(first), len(units))
            runs = ["".join(units[i:j]) for i, j in zip(heads, heads[1:])]
            sides = [[np.array(ids, np.int64) for ids in side.encode(runs)] for side in (self.a, self.b)]
            sound = np.array([self.a.spell(x) == run.encode() == self.b.spell(y) for run, x, y in zip(runs, *sides)])
            sizes = np.diff(heads)
            if not (broken := ~sound & (sizes > 1)).any():
                break
            first |= np.repeat(broken, sizes)
        out = []
        for side, coded in zip((self.a, self.b), sides):
            kept = [ids if ok else ids[:0] for ids, ok in zip(coded, sound)]
            ids = np.concatenate(kept)
            ends, counts = np.cumsum(side.lengths[ids]), np.array([len(k) for k in kept])
            before = np.append(0, ends)[np.cumsum(counts) - counts]
            out.append((ids, ends + np.repeat(edges[heads[:-1]] - before, counts)))
        return np.repeat(sound, sizes), out

    def _write_groups(self, a_ids: np.ndarray, b_ids: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[str, np.ndarray]:
        """All groups as text, and where in it each ends. ``in_a`` and ``in_b`` hold the groups' last tokens."""
        a_counts, b_counts = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
        a_to = np.arange(len(a_ids)) + np.repeat(in_b + 1 - b_counts, a_counts)
        b_to = np.arange(len(b_ids)) + np.repeat(in_a + 1, b_counts)
        n = len(self.a.digits)
        starts, widths = np.empty((2, len(a_ids) + len(b_ids)), np.int64)
        starts[a_to], widths[a_to] = self.a.places[a_ids], self.a.widths[a_ids]
        starts[b_to], widths[b_to] = self.b.places[b_ids] + n, self.b.widths[b_ids]
        text = np.append(self.a.digits, self.b.digits)[concatenated_ranges(starts, widths)]
        ends = np.cumsum(widths)
        text[ends[a_to[in_a]] - 1], text[ends[b_to[in_b]] - 1] = ord("|"), ord(";")
        return text.tobytes().decode(), ends[b_to[in_b]]

    def _learn(self, units: list[str]) -> None:
        edges = np.cumsum([0, *(len(u.encode()) for u in units)])
        sound, ((a_ids, a_ends), (b_ids, b_ends)) = self._encode(units, edges)
        a_edges, b_edges = (np.searchsorted(ends, edges, "right") for ends in (a_ends, b_ends))
        in_a, in_b = common_ends(a_ends, a_edges, b_ends, b_edges)
        text, ends = self._write_groups(a_ids, b_ids, in_a, in_b)
        upto = np.searchsorted(in_a, a_edges)  # groups before each unit
        cuts = np.append(0, ends)[upto].tolist()
        self.groups += [text[i : j - 1] if j > i else "" for i, j in zip(cuts, cuts[1:])]
        self.sound = np.append(self.sound, sound)
        self.sizes = np.vstack([self.sizes, np.column_stack([np.diff(a_edges), np.diff(b_edges), np.diff(upto)])])
        self.links = np.append(self.links, (a_ids[in_a] << 32) + b_ids[in_b])

    def places(self, texts: list[str | None]) -> list[np.ndarray]:
        """The units of a space and each text; none if the text has no tokens."""
        places, new = self.units.places([" " + t if t else None for t in texts])
        if new:
            self._learn(new)
        return [p if self.sound[p].all() else p[:0] for p in places]


def _aligner(tokenizer: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, which remembers units between tasks."""
    key = ("alignment", hashlib.sha256(tokenizer.encode() + model).digest())
    return kept_in_worker(key, lambda: Aligner(tokenizer, model))


LINKS = "array<struct<a_id: int, b_id: int, n: int>>"


def align_texts(docs: DataFrame, tokenizer: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer, ``model`` a sentencepiece
    model that puts a space before each text; the first gets a space before the text too.
    ``groups`` lists the ids of either tokenizer that cover the same bytes, as in
    ``a1,a2|b1;a3|b2,b3``; ``links`` the pairs of tokens that end together, and how often.

    Special tokens in a text are ordinary text. Texts that are null or empty, or whose
    bytes a tokenizer does not give back, have no tokens: zeros and empty results. Repeated
    rows and null ids stay. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                if len(aligner.units) > MOST_UNITS:
                    aligner.forget()
                part = batch.slice(at, TEXTS_AT_ONCE)
                places = aligner.places(part.column(1).to_pylist())
                first = np.cumsum(aligner.sizes[:, 2]) - aligner.sizes[:, 2]
                totals, links = np.zeros((len(places), 3), np.int64), []
                for i, own in enumerate(places):
                    sizes = aligner.sizes[own]
                    totals[i] = sizes.sum(axis=0)
                    links.append(np.unique(aligner.links[concatenated_ranges(first[own], sizes[:, 2])], return_counts=True))
                pairs, times = (np.concatenate(x) for x in zip(*links))
                linked = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, times)], ["a_id", "b_id", "n"]
                )
                groups = [";".join(map(aligner.groups.__getitem__, p.tolist())) for p in places]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, totals.T), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(x) for x, _ in links)]), pa.int32()), linked)],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
                )

    result = f"doc_id long, n_a long, n_b long, n_groups long, groups string, links {LINKS}"
    return docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(align, result)


def count_links(aligned: DataFrame) -> DataFrame:
    """``a_id``, ``b_id`` and ``n_links``: how often two tokens end together in all texts."""
    return aligned.select(F.inline("links")).groupBy("a_id", "b_id").agg(F.sum("n").alias("n_links"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum``, in place of ``links``.

    ``counts`` is what ``count_links`` returned for all texts. ``n_links`` counts the links of a
    text, ``count_sum`` sums their counts, and ``n_best`` tells how many have the highest
    count of their second token. The counts go to every task. Of two tokens that end
    together one ends with the other, so there are never more pairs than the tokens of both
    vocabularies have bytes.
    """
    counted = counts.select("a_id", "b_id", "n_links").toArrow()
    a_id, b_id, times = (counted[c].to_numpy().astype(np.int64) for c in ("a_id", "b_id", "n_links"))
    most = np.zeros(b_id.max(initial=-1) + 1, np.int64)
    np.maximum.at(most, b_id, times)
    order = np.argsort((a_id << 32) + b_id)
    table = ((a_id << 32) + b_id)[order], times[order], (times == most[b_id])[order]
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            edges, _ = lists(pa.ListArray.from_arrays(batch.column("links").offsets, batch.column("links").values.field("n")))
            a, b, n = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in batch.column("links").flatten().flatten())
            at = np.searchsorted(known, (a << 32) + b)
            sums = np.vstack([np.zeros(3, np.int64), np.cumsum(np.column_stack([n, n * best[at], n * counts[at]]), axis=0)])
            found = np.diff(sums[edges], axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found.T)], names)

    names = [c for c in aligned.columns if c != "links"] + ["n_links", "n_best", "count_sum"]
    schema = aligned.drop("links").schema
    for name in names[-3:]:
        schema = schema.add(name, "long")
    return aligned.select(*[c for c in aligned.columns if c != "links"], "links").mapInArrow(weigh, schema)


def run_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers go together in every text of ``documents``.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    aligned = materialize(align_texts(docs, tokenizer, model).withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return weigh_links(aligned, count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
