import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketline.llm import queries
from docketline.llm.tokens.counting import token_count
from docketline.llm.tokens.pre_tokens import PreTokenizer
from tests.llm import made_up
from tests.support import assert_same_rows, read_table_rows


def get_reference_token_counts(path, texts: list[str | None]) -> list[int]:
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate random strings rich in characters that pre-tokenizers split differently."""
    rng = random.Random(0)
    parts = [*"  \n\t\r\x0b\x1c\x85\xa0\u180e\u2028\u200b", *"''sStdm1290.!<|>=ae"]
    parts += [*"ÉİΣ日²😀", *"\u0301\u0338\u0958\u212a\u1112\u1161"]
    parts += ["<|endoftext|>", "<|startoftext|>", "endoftext", "'ll", "'re", "hello"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(count)]


def test_counts_match_reference_tokenizer(spark, corpus_dir, tokenizer_dir):
    docs = read_table_rows(corpus_dir, "documents")
    counts = get_reference_token_counts(
        tokenizer_dir / "word_bpe_49k.json", [doc["text"] for doc in docs]
    )
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len((doc["text"] or "").encode()),
            "n_tokens": n,
            "over_limit": n > 2048,
        }
        for doc, n in zip(docs, counts)
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("table_entries", [0, 50])
def test_edge_case_counts_are_exact_regardless_of_lookup_table_size(
    documents, tokenizer_dir, name, table_entries
):
    unicode_chars = [
        chr(code_point)
        for code_point in range(1, 0x11000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *generate_edge_case_texts(5_000),
        "".join(f"{char}!{char}1 {char} \n" for char in unicode_chars),
    ]
    docs = documents(texts).repartition(10)
    counts = docs.select(
        "doc_id", token_count(docs, str(tokenizer_dir / name), table_entries)
    ).collect()
    assert [count for _, count in sorted(counts)] == get_reference_token_counts(
        tokenizer_dir / name, texts
    )


def test_counts_are_exact_with_add_prefix_space(documents, tokenizer_dir, tmp_path):
    tokenizer_config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_bytes())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    docs = documents(texts := generate_edge_case_texts(200))
    counts = docs.select("doc_id", token_count(docs, str(path))).collect()
    assert [count for _, count in sorted(counts)] == get_reference_token_counts(
        path, texts
    )


def test_splits_plain_text_into_individual_pre_tokens(tokenizer_dir):
    pre_tokenizer = PreTokenizer.of(
        json.loads((tokenizer_dir / "word_bpe_49k.json").read_bytes())
    )
    pre_tokens = pre_tokenizer.split(
        pa.array(["It's a café, 2go!", "", "<|endoftext|>"])
    )
    assert pre_tokens.values.to_pylist() == [
        "It",
        "'s",
        " a",
        " café",
        ",",
        " 2",
        "go",
        "!",
        "<|endoftext|>",
    ]
    assert pre_tokens.counts.tolist() == [8, 0, 1]


def test_handles_null_ids_duplicate_rows_extra_columns_and_invalid_utf8(
    table, tokenizer_dir
):
    docs = made_up.with_clashing_columns(table("documents", [{}, {}]))
    docs = docs.withColumn("text", F.lit(b"a \xff").cast("string"))
    path = tokenizer_dir / "word_bpe_49k.json"
    counts = docs.select(token_count(docs, str(path))).collect()
    assert [count for (count,) in counts] == get_reference_token_counts(
        path, ["a \ufffd"] * 2
    )
