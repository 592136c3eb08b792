import base64
import glob
import gzip
import hashlib
import os
import random
import re
import time
from datetime import date

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlframe.llm.pseudonyms import Permuter, _pattern, iban_digits, luhn_digit, pseudonymise, pseudonymise_texts
from crawlframe.llm.token_counts import count_tokens
from crawlframe.llm.warc import capture_index, merge_sorted, read_records, url_key, write_archives


def test_token_counts_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    planes = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = ["", None, " ", "  two  spaces \n\n\t end ", "it's we'LL they've 12345 1²3", "a<|endoftext|>b <|endoftext|>", "\x1c\x1d a\x85b c d"]
    texts += ["".join(rng.choices(planes, k=60)) for _ in range(300)] + ["word " * 250_000]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens_before string")
    found = {row.doc_id: (row.n_bytes, row.n_tokens) for row in count_tokens(docs, file).collect()}
    encoded = Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert found == {i: (len((t or "").encode()), len(e.ids)) for i, (t, e) in enumerate(zip(texts, encoded, strict=True))}


def test_other_tokenizers_are_refused(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("size", [2, 3, 10, 255, 1000])
def test_permutation_moves_every_value(size):
    permuter = Permuter(b"key")
    moved = [permuter(value, size, "test") for value in range(size)]
    assert sorted(moved) == list(range(size))
    assert all(value != new for value, new in enumerate(moved))


def test_pseudonyms_keep_format_and_checks():
    # All values are made up for the test.
    card = "411111111111111"
    card += luhn_digit(card)
    iban = f"DE{iban_digits('DE', '370400440532013000')}370400440532013000"
    text = f"Card {card}, {iban}, born 1984-02-29 or 29.02.1984, call +1 (988) 555-2485 10.1.2.3 or jo.doe@mail.example; token = \"00ff00ff00ff\""
    new, count = pseudonymise(text, Permuter(b"key"), _pattern())
    assert count == 8
    form = r"Card (\d{16}), (DE\d{20}), born (\d{4}-\d\d-\d\d) or (\d\d\.\d\d\.\d{4}), call (\+1 \(\d{3}\) \d{3}-\d{4}) ([\d.]+) or ([a-z]{2}\.[a-z]{3}@mail\.example); token = \"([0-9a-f]{12})\""
    values = re.fullmatch(form, new).groups()
    assert not any(value in text for value in values)
    assert luhn_digit(values[0][:-1]) == values[0][-1]
    assert iban_digits("DE", values[1][4:]) == values[1][2:4]
    assert pseudonymise(text, Permuter(b"key"), _pattern()) == (new, count)
    assert pseudonymise(text, Permuter(b"other"), _pattern())[0] != new


def test_numbers_behind_a_value_do_not_change_its_pseudonym():
    # All values are made up for the test.
    card = "4111 1111 1111 111"
    card += luhn_digit(card.replace(" ", ""))
    iban = f"BE{iban_digits('BE', '096123456769')} 0961 2345 6769"
    cases = [("+1 (826) 555-4081", " 190"), ("(826) 555-4081", " 22"), (card, " 123"), (card, " 12/27"), (iban, " BIC"), (iban, f" {iban}")]
    for value, behind in cases:
        alone, _ = pseudonymise(value, Permuter(b"key"), _pattern())
        new, count = pseudonymise(f"See {value}{behind}.", Permuter(b"key"), _pattern())
        assert alone != value
        assert new == f"See {alone}{behind.replace(value, alone)}."
        assert count == 1 + (value in behind)


def hidden(text):
    return pseudonymise(text, Permuter(b"key"), _pattern())[0]


def test_a_day_has_one_pseudonym_in_all_notations():
    seen = set()
    for number in range(date(1999, 6, 1).toordinal(), date(2002, 6, 1).toordinal()):
        day = date.fromordinal(number)
        moved = date.fromisoformat(hidden(day.isoformat()))
        seen.add(moved)
        assert moved != day
        for form in ("%d.%m.%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d"):
            assert hidden(day.strftime(form)) == moved.strftime(form)
    assert len(seen) == 1096
    assert hidden("31.02.2001 00/11/2001 1850-01-01") == "31.02.2001 00/11/2001 1850-01-01"


def test_phones_of_other_countries():
    # All numbers are made up for the test.
    for number, form in [("+49 30 1234567", r"\+49 \d\d \d{7}"), ("+33 1 42 68 53 00", r"\+33 \d \d\d \d\d \d\d \d\d"),
                         ("+353 1 234 5678", r"\+353 \d \d{3} \d{4}"), ("+44 (20) 7946 0018", r"\+44 \(\d\d\) \d{4} \d{4}")]:
        new = hidden(f"Call {number}, please.")
        assert re.fullmatch(f"Call {form}, please\\.", new) and number not in new
        plain = "+" + re.sub(r"\D", "", number)
        assert hidden(plain) == "+" + re.sub(r"\D", "", new)


@pytest.mark.parametrize("text", ["7" * 10_000, "1 " + "aB3_-" * 200_000, "x9" * 500_000 + "@mail.example", "+1" * 300_000, "5" * 200_000,
                                  "1-" * 400_000, "a@" * 300_000, "1.2" * 300_000, "AB12 " * 200_000])
def test_very_long_words_and_numbers(text):
    started = time.monotonic()
    new = hidden(text)
    assert len(new) == len(text) and time.monotonic() - started < 20
    if text.isdigit():
        assert new.isdigit() and new != text and hidden(text[:-1] + "0") != new


def test_clean_texts_and_other_columns_stay(spark):
    rows = [(1, "Version 3, 2021: 12 apples at 3.50", "a", 1), (2, None, None, None), (None, "", "b", 2), (3, "x" * 100_000, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, c0 int")
    assert sorted(pseudonymise_texts(docs, "k").collect(), key=str) == sorted(docs.collect(), key=str)
    assert pseudonymise_texts(docs, "k").schema.names == docs.schema.names


def test_archives_round_trip_in_order(spark, tmp_path):
    rng = random.Random(6)
    pages = [(i, f"https://www.s{rng.randint(0, 3)}.example/p/{rng.randint(0, 40)}?Q={i % 2}", rng.choice(["same", f"<p>WARC/1.1\r\n\r\n{i}é</p>"])) for i in range(300)]
    pages += [(400, None, None), (401, "http://[bad", ""), (None, "https://s1.example/", "same"), (7, pages[7][1], pages[7][2])]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    write_archives(docs, folder, F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) % 5))
    rows = sorted(capture_index(spark, folder).collect(), key=lambda r: (r.range_no, r.place))
    assert len(rows) == len(pages)
    keys = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in rows]
    assert keys == sorted(keys)
    first = {}
    for page, _, html in pages:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    html_of = {page: html or "" for page, _, html in pages}
    for row in rows:
        payload = html_of[row.page_id].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), digest)
        revisit = row.page_id != first[html_of[row.page_id]]
        assert (row.record_type, row.refers_to) == (("revisit", first[html_of[row.page_id]]) if revisit else ("response", None))
    stored = sum(len(list(read_records(gzip.open(file)))) for file in glob.glob(f"{folder}/*.gz"))
    assert stored == len(pages)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(7)
    for count in range(8):
        runs = [
            sorted(({"url_key": rng.choice("abc"), "captured_at": "t", "page_id": rng.randint(0, 9)} for _ in range(rng.randint(0, 12))),
                   key=lambda r: (r["url_key"], r["page_id"]))
            for _ in range(count)
        ]
        merged = [(r["url_key"], r["page_id"]) for r in merge_sorted(runs)]
        assert merged == sorted((r["url_key"], r["page_id"]) for run in runs for r in run)


def test_url_key():
    assert url_key("HTTPS://www.Shop.example:443/A?b=C#d") == "example,shop)/a?b=c"
    assert url_key(None) == ""
