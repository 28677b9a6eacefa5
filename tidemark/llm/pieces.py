"""SentencePiece encoding that knows where in the text each piece comes from, and decoding.

A text is first normalised: at each place the longest prefix that the model's
compiled character map holds is replaced, spaces become ``▁``, and one more goes
in front.  The place that every normalised character comes from is recorded, so
the end of each piece can be given as a byte of the original text.

The pieces follow from merging characters, the pair with the best score first.
Most words were met before and are only looked up.  A character that the
vocabulary lacks becomes one piece for each of its bytes; the last of these
stands for the whole character, the others end where it begins.

Defined results: a null or empty text has only its begin and end ids and decodes
to an empty text; the strings of control pieces are ordinary text; long texts
are encoded whole; other columns are never read.  Models other than byte-pair
models with byte pieces, and those with user-defined or unused pieces, are
refused.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import over_batches, small_batches, texts
from tidemark.llm.merges import Memo, merge_few_pairs, merge_pairs, merge_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


def character_map(compiled: bytes) -> dict[str, str]:
    """What a compiled character map replaces.

    It holds the size of a trie in bytes, the trie as a double array, and the
    replacements, each with a zero byte behind it.  A unit of the array has the
    byte that leads to it in its lowest 8 bits, bit 8 if a prefix ends there
    (its value then lies in the first child), and the offset of its children
    from bit 10 on, times 256 if bit 9 is set.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
    replacements, found, to_visit = compiled[4 + size:], {}, [(0, b"")]
    while to_visit:
        at, prefix = to_visit.pop()
        unit = units[at]
        base = at ^ (unit >> 10) << ((unit & 1 << 9) >> 6)
        if unit >> 8 & 1:
            start = units[base] & (1 << 31) - 1
            found[prefix.decode()] = replacements[start:replacements.index(b"\0", start)].decode()
        to_visit += [(base ^ b, prefix + bytes([b])) for b in range(1, 256)
                     if (base ^ b) < len(units) and units[base ^ b] & (1 << 31 | 255) == b]
    return found


def merging_groups(pieces: list[str]) -> list[str]:
    """Groups of characters that no piece mixes, the largest first: letters of a script, say, or punctuation.

    Spaces in front of a piece don't count.  As no merge crosses from one group
    into another, a text may be cut between them.
    """
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        word = piece.lstrip(SPACE)
        members = set(word)
        for known in {id(groups[c]): groups[c] for c in members if c in groups}.values():
            members |= known
        if len(word) > 1 or len(piece) > len(word):
            groups.update(dict.fromkeys(members, members))
    return sorted(("".join(sorted(g)) for g in {id(g): g for g in groups.values()}.values()), key=len, reverse=True)


class Normaliser:
    """Replaces longest prefixes and records where each resulting character comes from."""

    def __init__(self, replaced: dict[str, str], prefix: bool = True, single_spaces: bool = False) -> None:
        self.replaced, self.prefix, self.single_spaces = replaced, prefix, single_spaces
        self.longest = max(map(len, replaced), default=0)
        self.starts = re.compile(f"[{re.escape(''.join({p[0] for p in replaced}))}]") if replaced else None

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and for each of its characters and its end the character of ``text`` it comes from.

        None stands for the places of a text that only got its prefix.
        """
        if not text:
            return "", None
        if not self.replaced and not self.single_spaces:
            return SPACE * self.prefix + text.replace(" ", SPACE), None
        parts, places = self._replace(text)
        if self.single_spaces:
            kept = [m.span() for m in re.finditer("[^ ]+ ?", parts)]
            keep = np.fromiter(chain.from_iterable(range(*span) for span in kept), np.int64)
            if len(keep) and parts[keep[-1]] == " ":
                keep = keep[:-1]
            if not len(keep):
                return "", None
            parts, places = "".join(parts[i] for i in keep), places[np.append(keep, keep[-1] + 1)]
        if self.prefix:
            parts, places = " " + parts, np.insert(places, 0, places[0])
        normal = parts.replace(" ", SPACE)
        if self.single_spaces:
            normal = normal.rstrip(SPACE)  # the text's own signs for spaces count too
            places = places[:len(normal) + 1]
        return normal, places

    def _replace(self, text: str) -> tuple[str, np.ndarray]:
        parts, places, at = [], [], 0
        while at < len(text):
            start = self.starts and self.starts.search(text, at)
            plain_to = start.start() if start else len(text)
            parts.append(text[at:plain_to])
            places.extend(range(at, plain_to))
            at = plain_to
            if start:
                size = next((n for n in range(min(self.longest, len(text) - at), 0, -1) if text[at:at + n] in self.replaced), 1)
                part = text[at:at + size]
                part = self.replaced.get(part, part)
                parts.append(part)
                places.extend([at] * len(part))
                at += size
        return "".join(parts), np.array([*places, len(text)], np.int64)


class Pieces:
    """Encoder and decoder for the vocabulary and the rules of a model."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        kinds = {p.type for p in spec.pieces}
        if spec.trainer_spec.model_type != proto.TrainerSpec.BPE or BYTE not in kinds or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only byte-pair models with byte pieces and without user-defined or unused pieces can be read")
        rules = spec.normalizer_spec
        self.normalise = Normaliser(character_map(rules.precompiled_charsmap), rules.add_dummy_prefix, rules.remove_extra_whitespaces)
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.byte_ids = [i for i, p in enumerate(spec.pieces) if p.type == BYTE]  # in order of their bytes
        surface = {NORMAL: lambda p: p.piece.replace(SPACE, " ").encode(), BYTE: lambda p: bytes([int(p.piece[1:-1], 16)]),
                   UNKNOWN: lambda p: spec.trainer_spec.unk_surface.encode(), CONTROL: lambda p: b""}
        self.surfaces = [surface[p.type](p) for p in spec.pieces]
        self.starts_word = [p.type == NORMAL and p.piece.startswith(SPACE) for p in spec.pieces]
        self.is_control = np.array([p.type == CONTROL for p in spec.pieces])
        self._prepare_merges({p.piece: p.score for p in spec.pieces if p.type == NORMAL})

    def _prepare_merges(self, scores: dict[str, float]) -> None:
        longer = [piece for piece in scores if len(piece) > 1]
        merging = set("".join(longer))
        symbols = [*scores, *sorted(merging - scores.keys())]
        number = dict(zip(symbols, count()))
        rank = {score: i for i, score in enumerate(sorted({scores[p] for p in longer}, reverse=True))}
        self.symbols, self.number = symbols, number
        self.merges = merge_table((number[p[:cut]], number[p[cut:]], rank[scores[p]], number[p]) for p in longer
                                  for cut in range(1, len(p)) if p[:cut] in number and p[cut:] in number)
        groups = [re.escape(group) for group in merging_groups(longer)]
        self.units = re.compile("|".join([f"{SPACE}*[{group}]+" for group in groups] + [f"{SPACE}+", "."]), re.DOTALL)
        self.unit_codes = Memo(self._unit_codes)

    def _unit_codes(self, unit: str) -> bytes:
        """The pieces of a unit as 64-bit numbers: the id, and above its 32 bits how many characters the piece takes."""
        pieces = [unit]
        if len(unit) > 1:
            merge = merge_few_pairs if len(unit) < 50 else merge_pairs
            pieces = [self.symbols[s] for s in merge([self.number[c] for c in unit], self.merges)]
        codes = array("q")
        for piece in pieces:
            known = self.ids.get(piece)
            ids = [self.byte_ids[b] for b in piece.encode("utf-8", "replace")] if known is None else [known]
            codes.extend(ids)
            codes[-1] |= len(piece) << 32
        return codes.tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and the byte of the text at which each piece ends."""
        normal, places = self.normalise(text)
        codes = np.frombuffer(b"".join(map(self.unit_codes.__getitem__, self.units.findall(normal))), np.int64)
        ends = np.cumsum(codes >> 32)
        ends = places[ends] if places is not None else ends - self.normalise.prefix
        if not text.isascii():
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            ends = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[ends]
        ids = np.concatenate(([self.begin], codes & 0xFFFFFFFF, [self.end])).astype("<i4")
        return ids, np.concatenate(([0], ends, ends[-1:] if len(ends) else [0])).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that are no text become a replacement character each."""
        parts = [part.tolist() for part in np.split(ids, np.flatnonzero(self.is_control[ids]))]
        # Bytes on both sides of a control piece, which has no text itself, are not read as one character.
        text = "".join(b"".join(map(self.surfaces.__getitem__, part)).decode("utf-8", "each_byte") for part in parts)
        first = next((i for i in chain.from_iterable(parts) if self.surfaces[i]), None)
        starts_word = first is not None and self.starts_word[first] and (self.normalise.prefix or self.normalise.single_spaces)
        return text[1:] if starts_word else text


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """One coder for each worker process, so that tasks share its tables."""
    return Pieces(model)


def encode_and_decode(text: Column, model_file: str) -> Column:
    """A text's ``ids`` with begin and end, the byte at which each piece ``ends``, and the text ``decoded`` from the ids.

    Ids are packed as little-endian 32-bit numbers, the form in which training
    data is stored.  A piece begins where the one before it ends.  The file is
    read once, where the job is started.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def coded(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        coder = _pieces(model)
        try:
            for batch in small_batches(batches):
                both = [coder.encode(text) for text in texts(batch)]
                offsets = pa.array(np.cumsum([0, *(len(ends) for _, ends in both)]).astype(np.int32))
                yield pa.StructArray.from_arrays(
                    [pa.array([ids.tobytes() for ids, _ in both]), pa.ListArray.from_arrays(offsets, np.concatenate([ends for _, ends in both])),
                     pa.array([coder.decode(ids) for ids, _ in both])], ["ids", "ends", "decoded"])
        finally:
            coder.unit_codes.forget()

    return F.arrow_udf(over_batches(coded), "struct<ids:binary,ends:array<int>,decoded:string>")(text)


def encode_documents_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digests of the ids and of the text decoded from them, and how many bytes its pieces cover, of every document."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    coded = documents.select("doc_id", encode_and_decode(F.col("text"), model_file).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ends").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), F.element_at("ends", -1).alias("n_bytes_covered"))
