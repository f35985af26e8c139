"""Chat formatting: conversations as token ids with a mask for the assistant's text.

A conversation is rendered as a whole, with marks around each turn, and
encoded once. The tokenizer tells which characters each token covers, and the
assistant's turns are found among those by binary search. Marks are tokens of
their own, so no token reaches over the border of a turn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, processors

from clickwise.llm.tables import run_on_batches

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Text in which no mark can begin: a backslash is put into ``<|``, and one more into ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and where the assistant's texts are in it."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the spans; both are sorted."""
    mask = np.zeros(len(starts), bool)
    for a, b in spans:
        mask[np.searchsorted(starts, a, "left"):np.searchsorted(ends, b, "right")] = b > a
    return mask


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The characters under the mask, without escapes, each once."""
    parts, last = [], None
    for a, b in zip(starts[mask].tolist(), ends[mask].tolist()):
        if last is not None and a <= last:
            parts[-1][1] = last = max(b, last)
        else:
            parts.append([a, b])
            last = b
    return "".join(unescape(formatted[a:b]) for a, b in parts)


def chat_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer from its file, with the marks as added tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, BODY, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """A row for each conv_id of ``turns`` (conv_id, turn, role, text).

    ``formatted`` is the text, ``token_ids`` its tokens, ``token_starts`` and
    ``token_ends`` the characters that each covers, and ``loss_mask`` says
    which belong to assistant texts. Turns are in the order of ``turn``, then
    role and text; repeated rows are turns of their own. A null role or text
    is an empty one, and rows without a conv_id are one conversation.
    """
    path = tokenizer or default_tokenizer()
    empty = F.lit("")
    whole = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
        .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")))
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([whole.schema["conv_id"], T.StructField("formatted", T.StringType()), T.StructField("token_ids", numbers),
                           T.StructField("token_starts", numbers), T.StructField("token_ends", numbers),
                           T.StructField("loss_mask", T.ArrayType(T.BooleanType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chat_tokenizer(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rendered = [render(list(zip(r, t))) for r, t in zip(part.column("roles").to_pylist(), part.column("texts").to_pylist())]
                columns = [[text for text, _ in rendered], [], [], [], []]
                for (_, spans), code in zip(rendered, coder.encode_batch([text for text, _ in rendered], add_special_tokens=False)):
                    starts, ends = np.array(code.offsets, np.int32).reshape(-1, 2).T
                    for column, values in zip(columns[1:], (np.array(code.ids, np.int32), starts, ends, loss_mask(starts, ends, spans))):
                        column.append(values)
                kinds = [pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=schema.names)

    return run_on_batches(whole, run, schema)
