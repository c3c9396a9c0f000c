"""Tokenize text with a model's tokenizer, so sequences can be packed by token instead of word."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from ledgerloom.llm.corpus import coalesce_empty


def encode_text(text: Column | str, tokenizer_file: str) -> Column:
    """Return untruncated token ids, treating null as empty and special tokens as plain text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. It is read on the driver and serialized with
    the UDF, so executors do not need a copy.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_file).to_str()

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            ids = (
                tokenizer.encode(value.as_py(), add_special_tokens=False).ids
                for value in texts
            )
            yield pa.array(ids, pa.list_(pa.int32()))

    return encode(coalesce_empty(text))
