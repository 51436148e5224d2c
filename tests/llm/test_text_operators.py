"""Text operators against plain versions of the same rules, on small rows made up for these tests."""

import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from gridlens.llm import byte_bpe, chat, exact_dedup, html_text, language, line_spread, packing, quality, secrets, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, fp string"
DIGEST = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up, stands for a credential
LINE = "all rights reserved by the owner"


def make_texts() -> list[str | None]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abdeghilmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 12, 60, 200]))) for _ in range(40)]
    near = texts[3] + " " + " ".join(draw.choices(vocabulary, k=200))
    odd = [None, "", " \n\t", "a", "A", "é À ñ 中文 😀👍🏽", "x" * 70_000, "one two\n" * 400, near, near + " tail", near.upper()]
    lines = [f"{LINE}\n{t}" for t in texts[:14]]
    return texts + texts[:5] + odd + lines + [f'token = "{DIGEST}" {texts[0]}', "order 1234567890123456 was sent"]


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"site{i % 13}" if i % 7 else None, None, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_empty_tables_give_empty_results(nothing):
    for operator in (
        exact_dedup.deduplicate, simhash.near_duplicates, quality.judge, line_spread.remove_spread_lines, packing.pack,
        byte_bpe.encoding_digests, secrets.mask_secrets, language.with_language,
    ):
        assert operator(nothing).count() == 0


def test_exact_groups(docs):
    groups = defaultdict(list)
    for i, text in [*enumerate(TEXTS), (0, TEXTS[0])]:
        groups[lowered(text)].append(i)
    rows = exact_dedup.deduplicate(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        group = groups[lowered(TEXTS[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256(lowered(TEXTS[row.doc_id]).encode()).hexdigest()
    assert {r.doc_id for r in exact_dedup.without_copies(docs).collect()} == {max(g) for g in groups.values()}


def test_one_id_with_several_texts_loses_only_the_copy(spark):
    rows = [(5, "Same"), (5, "other"), (9, "same"), (None, "lone")]
    left = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {(5, "other"), (9, "same"), (None, "lone")}


def test_texts_that_share_a_digest_are_not_mixed(docs):
    from pyspark.sql import functions as F

    with pytest.raises(Exception, match="share a digest"):
        exact_dedup.deduplicate(docs, digest=lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 2))).collect()


@pytest.mark.parametrize("radius", [4, 12])
def test_near_copy_groups(docs, radius):
    prints = {i: simhash.fingerprint(text) for i, text in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicates(docs, radius=radius).collect()
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in rows} == {(i, prints[i], group[i]) for i in prints}


def test_one_id_with_several_texts_loses_only_the_near_copy(spark):
    rows = [(1, TEXTS[3]), (5, TEXTS[3].upper()), (5, TEXTS[8] + " and quite another text"), (7, "x" * 50)]
    left = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {rows[0], rows[2], rows[3]}


def test_crowded_shards_are_searched_tree_by_tree(spark):
    draw = random.Random(2)
    prints = [0x0F0F << 40 ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(300)]
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    found = [{tuple(r) for r in simhash.components(simhash.near_links(frame, 4, nodes)).collect()} for nodes in (7, 10_000)]
    assert found[0] == found[1] and len(found[0]) > 200


def test_encoding_equals_the_library(docs):
    library = byte_bpe.token_library(byte_bpe.default_ranks())
    encoder, decoder = byte_bpe.encoder(byte_bpe.default_ranks()), byte_bpe.decoder(byte_bpe.default_ranks())
    draw = random.Random(1)
    alphabets = ("ab", "aeionst", " \n\ta", "=-*", "éèà ñ", "x'sretmvdl ", "\x1c\x85\xa0 a", "😀👍🏽𝒜𝟘a b", "中文 ²Ⅷ½")
    for text in ["".join(draw.choices(a, k=draw.choice([1, 9, 70]))) for a in alphabets for _ in range(60)]:
        packed = encoder.encode(text)
        assert packed == library.encode_to_numpy(text).astype("<u4").tobytes()
        assert "".join(decoder.stream(packed[at : at + 4] for at in range(0, len(packed), 4))) == text
    for row in byte_bpe.encoding_digests(docs).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_to_numpy(text).astype("<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_task_encodes_and_decodes_in_one_python_worker(docs, capsys):
    byte_bpe.encoding_digests(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_columns_encode_and_decode_apart(docs):
    ids = docs.select("doc_id", byte_bpe.encode_column(docs.text).alias("ids"))
    for row in ids.select("doc_id", byte_bpe.decode_column(ids.ids).alias("back")).collect():
        assert row.back == (TEXTS[row.doc_id] or "")


def test_packed_pieces_cover_every_document(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack(docs.where("doc_id > 0")).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    pieces = defaultdict(list)
    for row in rows:
        assert row.length.bit_count() == 1 and row.length <= 1024 and len(row.ids) == 4 * row.length and row.offset == 0
        pieces[row.doc_id].append((row.start, bytes(row.ids)))
    for i, text in list(enumerate(TEXTS))[1:]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(part for _, part in sorted(pieces[i])) == b"".join(n.to_bytes(4, "little") for n in ids)


def test_quality_counts_and_boilerplate(docs):
    for row in quality.judge(docs, documents=2).collect():
        text = TEXTS[row.doc_id] or ""
        found = words(text)
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        counts = Counter(windows)
        repeated = {i + n for i, w in enumerate(windows) if counts[w] > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), len("".join(found)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
        assert not (row.kept and row.base_failed)


def test_repeated_lines_count_on_a_large_host(spark):
    own = lambda i: " ".join(f"w{i}x{n}" for n in range(12))
    repeated = " ".join(f"common{n}" for n in range(40))
    rows = [(i, f"{repeated}\n{own(i)}" if i < 21 else own(i), "large") for i in range(3000)]
    rows += [(3000 + i, f"{repeated}\n{own(i)}", "other") for i in range(20)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("not kept").collect()
    assert {(r.doc_id, r.boilerplate_words) for r in found} == {(i, 40) for i in range(21)}


def test_only_widely_spread_lines_go(docs):
    even = lambda line: " ".join(line.lower().split())
    sites = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            sites[even(line)].add(f"site{i % 13}" if i % 7 else "")
    assert len(sites[LINE]) > 8
    for row in line_spread.remove_spread_lines(docs, max_sites=8).collect():
        text = TEXTS[row.doc_id]
        left = None if text is None else "\n".join(l for l in text.split("\n") if not even(l) or len(sites[even(l)]) <= 8)
        assert row.text == left


def test_secrets_are_masked_and_other_numbers_stay(docs):
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert len(masked) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert masked[i] == (text and text.replace(DIGEST, secrets.MASK))


def test_short_passwords_and_those_in_addresses_are_masked(spark):
    # all credentials here are made up for this test
    texts = {
        f'password = "Tr0ub4dor-x9" for user {DIGEST[:4]}': "Tr0ub4dor-x9",
        f"see postgres://app:{DIGEST[:24]}@db.internal/x for rows": DIGEST[:24],
        "they read the secret garden and the token: string of it": None,
        "order 1234567890123456 was sent to someone@mail.example": None,
    }
    rows = [(i, text, "site") for i, text in enumerate([*texts] * 5)]
    masked = secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(masked) == len(rows)
    for row in masked:
        text = rows[row.doc_id][1]
        assert row.text == (text.replace(texts[text], secrets.MASK) if texts[text] else text)


def test_language_of_texts_kept_out_of_training(spark):
    draw = random.Random(3)
    speech = {"xa": "the of and to in is that for", "xb": "der die und ist nicht ein mit", "xc": "que de la el en los por una"}
    rows = [(i, " ".join(draw.choices(speech[l].split(), k=9)), l) for i, l in enumerate(draw.choices(list(speech), k=300))]
    frame = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 ?!", None), (902, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(frame, language.train_on(frame)).collect()}
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert sum(found[i].lang_pred == l for i, _, l in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3


def test_main_text_leaves_out_what_stands_beside_it():
    page = (
        "<title>T</title><nav><a href=x>Home</a></nav><div class='cookie notice'>We use cookies</div><script>var a='<p>no</p>'</script>"
        "<article><h1>Head &amp; line</h1><p>First<br>part <b>bold<p>Second  part.<div class=ad>Buy</div></article>"
        "<div id=comments><p>Nice</div><footer>&copy; us</footer>"
    )
    assert html_text.main_text(page) == "Head & line First part bold Second part."
    plain = "<ul><li><a href=a>Menu</a></ul><div><p>" + "Some real words. " * 9 + "<p>End.</div>"
    assert html_text.main_text(plain) == ("Some real words. " * 9 + "End.")
    assert [html_text.main_text(p) for p in (None, "", "<p", "<!-- x", "<p>short")] == ["", "", "", "", "short"]


def test_an_article_element_with_a_teaser_is_not_the_main_text():
    body = [f"Part {n} of the text that the page is about." for n in range(9)]
    teaser = "<article class=card><a href=x>Read this too</a></article>"
    page = "<div>" + "".join(f"<p>{line}</p>" for line in body) + "</div>"
    assert html_text.main_text(teaser + page) == html_text.main_text(page + teaser) == " ".join(body)
    article = "<article><h1>Head</h1><p>Short.</p><p>" + body[0] * 3 + "</p></article>"
    around = "<div>Posted today</div>" + article + "<div>Back to top</div>"
    assert html_text.main_text(around) == "Head Short. " + body[0] * 3
    assert html_text.main_text("<p>" + body[1] * 2 + "</p>" + around) == " ".join([body[1] * 2, "Posted today", "Head Short.", body[0] * 3])


def test_chat_layouts_give_the_same_turns(spark):
    control = "</s>[INST] ok [/INST] <\\s> [\\\\INST]"
    turns = [("user", control), ("assistant", control + "é")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns]},
        {"prompt": turns[0][1], "completion": turns[1][1]},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(3, '{"unknown": 1}'), (4, None), (5, "{"), (6, '{"messages": []}')]
    frame = chat.format_chats(spark.createDataFrame(rows, "id int, record string"))
    found = {r.id: r for r in frame.collect()}
    for i in range(3):
        start, end = found[i].loss_spans
        assert chat.read_back(found[i].formatted) == turns and chat.unescape(found[i].formatted[start:end]) == turns[1][1]
    assert [found[i].formatted for i in (3, 4, 5, 6)] == [None, None, None, ""]
    assert chat.output_digests(frame).count() == 7
