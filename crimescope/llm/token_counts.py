"""Exact token counts, with huge texts encoded in overlapping chunks.

A byte-level BPE splits a text into pretokens by a pattern that reads from left
to right and only looks at what follows. Once two readings of a text that began
at different places have a pretoken boundary in common, they agree from there
on. So a huge text is encoded in chunks that overlap: the tokens of one chunk
count up to a boundary that the next chunk has too, and that is far enough from
the cut that no cut pretoken or special string can have moved it. If an overlap
holds no such boundary (one unbroken run of letters, say), it is widened, in
the extreme to the whole rest of the text.

Other texts are cut before every space that something visible follows, where a
pretoken always begins. Most pieces are frequent words, which are encoded once
for a whole batch of texts.
"""

import os
import re
from collections import Counter
from functools import lru_cache
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 18
OVERLAP_CHARS = 1 << 10
BATCH_CHARS = 1 << 22
# Pieces that occur so often in a batch are encoded by themselves.
FREQUENT = 4
PIECE_START = re.compile(r"(?= \S)")


@lru_cache(maxsize=4)
def _load(name: str, definition: bytes):
    if name.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=definition)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, processors

    found = Tokenizer.from_str(definition.decode())
    found.no_truncation()
    found.no_padding()
    if _can_splice(found):
        # Offsets then include a pretoken's leading space.
        found.post_processor = processors.ByteLevel(trim_offsets=False)
    return found


def _can_splice(tokenizer) -> bool:
    """Whether pretokens are all that tokens depend on, and keep their offsets."""
    split = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or type(split).__name__ != "ByteLevel" or split.add_prefix_space or not split.use_regex:
        return False
    added = tokenizer.get_added_tokens_decoder().values()
    return not any(x.lstrip or x.rstrip or x.single_word or " " in x.content for x in added)


def count_by_piece(tokenizer, texts: list[str]) -> list[int]:
    """Tokens of every text. Frequent pieces are encoded once; the rest of each
    text, put together, still splits where its pieces begin."""
    sizes = lambda x: [len(e.ids) for e in tokenizer.encode_batch_fast(x, add_special_tokens=False)]
    pieces = [PIECE_START.split(text) for text in texts]
    frequent = [piece for piece, n in Counter(chain.from_iterable(pieces)).items() if n >= FREQUENT]
    tokens = dict(zip(frequent, sizes(frequent), strict=True))
    rest = sizes(["".join(piece for piece in x if piece not in tokens) for x in pieces])
    return [n + sum(map(tokens.get, x, repeat(0))) for n, x in zip(rest, pieces, strict=True)]


def _starts(encoding, at: int) -> dict[int, int]:
    """Offset in the text of each pretoken's start -> tokens before it."""
    found, last = {}, object()
    for k, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if word is None or word != last:
            found.setdefault(at + start, k)
        last = word
    return found


def count_spliced(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoded in chunks that overlap."""
    special = max((len(x.content) for x in tokenizer.get_added_tokens_decoder().values()), default=0)
    encode = lambda a, b: tokenizer.encode(text[a:b], add_special_tokens=False)
    total, start, skip = 0, 0, 0
    here = encode(0, chunk)
    end = min(chunk, len(text))
    while end < len(text):
        shared, width = None, overlap
        own = _starts(here, start)
        while shared is None:
            after = max(start + 1, end - width)
            until = min(len(text), after + max(chunk, 2 * width))
            following = encode(after, until)
            theirs = _starts(following, after)
            # The last pretoken and what a cut special string could reach are left out.
            sure = min(max(own, default=start), end - special - 1)
            shared = max((x for x in own if x in theirs and after < x <= sure and own[x] >= skip), default=None)
            if shared is None and after == start + 1:
                # The whole chunk is one run: take a longer chunk from its start.
                end = min(len(text), start + 2 * (end - start))
                here, own = encode(start, end), None
                break
            width *= 4
        if own is None:
            continue
        total += own[shared] - skip
        here, start, end, skip = following, after, until, theirs[shared]
    return total + len(here.ids) - skip


def count_tokens(
    documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Bytes and tokens of every whole text.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece, read once on the driver. No begin, end or
    other special tokens are added; special strings inside a text are treated
    as the library does by default. Tokenizers that change the text first
    encode each text in one piece.

    Returns one row per document row: ``id_col``, n_bytes (UTF-8) and n_tokens.
    A null or empty text has 0 of both.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    name = os.path.basename(tokenizer_file)

    def count(texts: list[str]) -> list[int]:
        tokenizer = _load(name, definition)
        if name.endswith(".model"):
            return [len(x) for x in tokenizer.encode(texts, num_threads=1)]
        if _can_splice(tokenizer):
            return count_by_piece(tokenizer, texts)
        return [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(batches):
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            sizes, held, chars = [0] * len(texts), [], 0
            for k, text in enumerate(texts):
                if len(text) > chunk_chars and name.endswith(".json") and _can_splice(_load(name, definition)):
                    sizes[k] = count_spliced(_load(name, definition), text, chunk_chars)
                    continue
                held.append(k)
                chars += len(text)
                if chars >= BATCH_CHARS:
                    for i, n in zip(held, count([texts[i] for i in held]), strict=True):
                        sizes[i] = n
                    held, chars = [], 0
            for i, n in zip(held, count([texts[i] for i in held]) if held else [], strict=True):
                sizes[i] = n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64())], names=["id", "n_bytes", "n_tokens"]
            )

    kind = documents.schema[id_col].dataType
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    schema = f"id {kind.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(counts, schema).withColumnRenamed("id", id_col)
