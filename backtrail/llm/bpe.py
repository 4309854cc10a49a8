"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary table.

Spark splits each text into words, encodes each distinct word once, and joins the token ids back by
position. The word table has two parts. Frequent words would be hot keys in a shuffle, so they go in
a size-limited broadcast table. The long tail of rare words is unbounded, so those are shuffled for
encoding. For the join with their token ids, each document is shuffled as a `skeleton`: the
compressed indices of its frequent words, which take a third of the size of its text.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode_outer,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from backtrail.llm.batches import (
    Results,
    to_list_array,
    sizes_to_offsets,
    list_offsets,
    get_bytes_and_offsets,
    text_or_empty,
    with_batch_results,
)
from backtrail.llm.ordered_join import join_by_position
from backtrail.llm.tokenizer import WordEncoder, pretokenize_column
from backtrail.settings import parallelism
from backtrail.sources.scratch import stage

# Sample one in this many documents to find frequent words. Sampling only affects whether a word is
# broadcast or shuffled.
_SAMPLING_INTERVAL = 8
_MAX_FREQUENT_WORD_LENGTH = 48
# Word index that marks a rare word in the `skeleton` column.
_RARE_WORD_PLACEHOLDER = 0
_KEY_COLUMNS = ["id_key", "text_key"]


def encode(
    docs: DataFrame, tokenizer: Tokenizer, frequent_words: int = 400_000
) -> DataFrame:
    """Tokenize each document without adding special tokens, returning only `doc_id` and `ids`.

    Every row is encoded, even if its `doc_id` is duplicated or null. Null text yields no tokens.
    `frequent_words` limits the size of the broadcast table and does not affect the result.
    """
    text = text_or_empty()
    pretokenized = docs.select(
        "doc_id",
        coalesce("doc_id", xxhash64(text)).alias("id_key"),
        F.hash(text).alias("text_key"),
        pretokenize_column(text).alias("words"),
    )
    frequent_df = stage(_encode_frequent_words(pretokenized, tokenizer, frequent_words))
    word_lookup = frequent_df.select("word", "number")
    packed_docs = join_by_position(
        pretokenized, "words", word_lookup, array, _pack, "skeleton binary"
    )
    frequent_ids = (
        frequent_df.select("number", "ids")
        .toArrow()
        .sort_by("number")["ids"]
        .combine_chunks()
    )
    id_dtype = _token_id_dtype(tokenizer)

    def assemble_token_ids(batch: pa.StructArray) -> Results:
        unpacked = [_unpack(packed) for packed in batch.field("skeleton").to_pylist()]
        word_indices = np.concatenate(unpacked)
        rare_ids = batch.field("rare").flatten()
        take_indices = word_indices.astype(np.int64) - 1
        take_indices[word_indices == _RARE_WORD_PLACEHOLDER] = len(
            frequent_ids
        ) + np.arange(len(rare_ids))
        encoded_words = pa.concat_arrays(
            [frequent_ids, rare_ids.cast(frequent_ids.type)]
        )
        data, word_offsets = get_bytes_and_offsets(encoded_words.take(take_indices))
        doc_offsets = (
            word_offsets[sizes_to_offsets([*map(len, unpacked)])] // id_dtype.itemsize
        )
        return {"ids": to_list_array(data.view(id_dtype).astype(np.int32), doc_offsets)}

    joined = packed_docs.join(
        _encode_rare_words(pretokenized, word_lookup, tokenizer).hint("merge"),
        _KEY_COLUMNS,
        "left",
    )
    encoded = with_batch_results(
        joined, assemble_token_ids, "ids array<int>", of=struct("skeleton", "rare")
    )
    return encoded.select("doc_id", "ids")


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the `ids` array with the `decoded` text, including special tokens.

    Null and out-of-vocabulary ids are skipped. A null or empty array decodes to "".
    """
    vocabulary = tokenizer.get_vocab()
    decoder = tokenizer.decoder
    separator = " " if decoder is None else "\0"
    vocab_columns = {
        "id": pa.array(vocabulary.values(), pa.int32()),
        "piece": [separator + token for token in vocabulary],
    }

    def detokenize(chunks: pa.ListArray, _: np.ndarray) -> pa.Array:
        texts = pc.binary_join(chunks, pa.scalar("", chunks.type.value_type))
        if decoder is None:
            return pc.binary_replace_slice(texts, 0, 1, "")
        token_lists = (text.split(separator)[1:] for text in texts.to_pylist())
        return pa.array(map(decoder.decode, token_lists), texts.type)

    vocab_df = stage(
        encoded.sparkSession.createDataFrame(pa.table(vocab_columns).sort_by("id"))
    )
    return join_by_position(
        encoded, "ids", vocab_df, partial(concat_ws, ""), detokenize, "decoded string"
    )


def _encode_frequent_words(
    pretokenized: DataFrame, tokenizer: Tokenizer, limit: int
) -> DataFrame:
    """Return the most frequent words with their token `ids` and 1-based frequency rank `number`."""
    sampled = pretokenized.filter(
        pmod(xxhash64(*_KEY_COLUMNS), lit(_SAMPLING_INTERVAL)) == 0
    )
    sort_keys = [desc("count"), "word"]
    top_words = (
        sampled.select(explode_outer("words").alias("word"))
        .filter(octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
        .groupBy("word")
        .count()
        .orderBy(*sort_keys)
        .limit(limit)
        .select("word", row_number().over(Window.orderBy(*sort_keys)).alias("number"))
    )
    return _with_token_ids(top_words, tokenizer).sortWithinPartitions("number")


def _encode_rare_words(
    pretokenized: DataFrame, word_lookup: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """For each document with rare words, collect their token ids into `rare` in position order."""
    # Pack the text key and word position into a single long for the shuffle.
    packed_position = shiftleft(col("text_key").cast("long"), 32) + col("position")
    doc_key = [col("id_key"), shiftright("place", 32).cast("int")]
    rare_words = (
        pretokenized.select(
            *_KEY_COLUMNS, posexplode_outer("words").alias("position", "word")
        )
        .filter(isnotnull("word"))
        .join(broadcast(word_lookup), "word", "left_anti")
        .select("id_key", packed_position.alias("place"), "word")
    )
    sorted_words = sort_array(collect_set(struct("place", "ids")))
    return (
        _with_token_ids(rare_words, tokenizer)
        .repartition(parallelism(pretokenized.sparkSession), *doc_key)
        .groupBy(*doc_key)
        .agg(sorted_words["ids"])
        .toDF(*_KEY_COLUMNS, "rare")
    )


def _with_token_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the token `ids` of each `word` as bytes. Duplicates are colocated and encoded once."""
    encoder = WordEncoder(tokenizer)
    id_dtype = _token_id_dtype(tokenizer)

    def encode_words(words: pa.Array) -> Results:
        ids = encoder.encode_words(words)
        arrays = list_offsets(ids) * id_dtype.itemsize, ids.flatten().to_numpy().astype(
            id_dtype
        )
        buffers = [None, *map(pa.py_buffer, arrays)]
        return {"ids": pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)}

    word = col("word")
    num_partitions = parallelism(df.sparkSession)
    # Words too long to broadcast can still be hot keys, so salt them and encode them in each task.
    salt = when(octet_length(word) > _MAX_FREQUENT_WORD_LENGTH, F.hash(*df.columns))
    partitioned = df.repartition(num_partitions, word, salt).sortWithinPartitions(word)
    return with_batch_results(partitioned, encode_words, "ids binary", of=word)


def _token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    return np.min_scalar_type(max(tokenizer.get_vocab().values()))


def _pack(chunks: pa.ListArray, counts: np.ndarray) -> pa.Array:
    """Compress word indices by byte plane, since the mostly zero high bytes compress very well."""
    word_indices = (
        chunks.flatten()
        .flatten()
        .fill_null(_RARE_WORD_PLACEHOLDER)
        .to_numpy()
        .astype("<u4")
    )
    byte_planes = word_indices.view(np.uint8).reshape(-1, 4).T
    starts = list_offsets(chunks.flatten())[list_offsets(chunks)]
    rows = (
        byte_planes[:, start : start + count].tobytes()
        for start, count in zip(starts, counts)
    )
    return pa.array(map(_compress, rows), pa.binary())


def _compress(data: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=-9, memLevel=4, strategy=zlib.Z_RLE)
    return compressor.compress(data) + compressor.flush()


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed, wbits=-9), np.uint8).reshape(
        4, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), "<u4")
