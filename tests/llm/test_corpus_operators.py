"""Text operators against brute force on small texts made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coldline.llm.benchmark_leaks import benchmark_leaks, edit_distance_within
from coldline.llm.chat_format import ChatTemplate, chat_digests, format_conversations
from coldline.llm.components import connected_components
from coldline.llm.language_id import identify_languages
from coldline.llm.near_duplicates import near_duplicates, without_near_duplicates
from coldline.llm.quality_rules import quality_rules
from coldline.llm.repeated_lines import repeated_lines
from coldline.llm.repeated_passages import _located, check_cover, repeated_passages
from coldline.llm.source_mix import mixed_documents
from coldline.llm.toxicity import ClauseGrammar, score_toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["salt", "fish", "ice", "box", "dock", "net", "crew", "tide", "Å", "quay", "boat", "gull"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    shared = prose(1, 60)
    rows = [(1, shared), (2, shared), (2, shared), (3, prose(2, 20) + "\n" + shared + "\n" + prose(3, 20)),
            (4, None), (5, ""), (6, " \n\t "), (None, prose(4, 80)), (7, "one two"), (8, "ONE two"),
            (9, prose(5, 3000)), (10, prose(6, 30) + " " + " ".join(["echo"] * 60))]
    return spark.createDataFrame([(i, t, "en", None if i == 9 else "a", 0) for i, t in rows], COLUMNS)


def texts(documents):
    return [(r.doc_id, r.text or "") for r in documents.collect()]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_repeated_passages_match_brute_force(documents):
    seen = Counter(tuple(w[i:i + 35]) for _, t in texts(documents) for w in [words(t)] for i in range(len(w) - 34))
    expected = []
    for doc_id, text in texts(documents):
        w, gone = words(text), set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = [tuple(r) for r in repeated_passages(documents).drop("kept_text").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_a_set_that_is_no_difference_cover_is_refused():
    with pytest.raises(ValueError):
        check_cover((0, 1, 2), 21)


def test_repeated_lines_stay_where_they_first_occur(spark):
    rows = [(1, "A shared line here\nown 1"), (2, " a SHARED line here \n\nown 2"), (3, None), (4, "short\nshort")]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in repeated_lines(
        spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], COLUMNS)).collect()}
    assert found == {1: ("A shared line here\nown 1", 2, 0), 2: ("\nown 2", 3, 1), 3: ("", 1, 0),
                     4: ("short\nshort", 2, 0)}


def test_near_duplicates(spark, documents):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, documents).collect()}
    assert found[1] == (56, 1, True) and found[2] == (56, 1, False)
    assert found[4] == found[5][:1] + (4, True) and found[5] == (0, 5, True)
    assert found[7] == (1, 7, True) and found[8] == (1, 7, False)
    assert found[3][1:] == (3, True)


def test_one_row_of_each_group_stays(spark):
    one, two, three = prose(60, 80), prose(61, 80), prose(62, 80)
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (None, two + " end"), (3, three),
            (3, three + " end"), (4, prose(63, 80)), (None, prose(64, 80)), (5, "")]
    frame = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], COLUMNS)
    kept = without_near_duplicates(spark, frame).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "4", "5", "None", "None"]
    assert len({r.text for r in kept}) == 6 and kept[0].asDict().keys() == set(frame.columns)


def edited_copies(n):
    """Copies of one text with up to seven words replaced, added or left out, some copied again."""
    rng, texts = random.Random(7), [prose(20, 160)]
    while len(texts) < n:
        copy = (texts[0] if rng.random() < 0.7 else rng.choice(texts)).split()
        for _ in range(rng.randrange(8)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"] * rng.randrange(2)
        texts.append(" ".join(copy))
    return texts


def test_edited_copies_of_one_text_match_brute_force(spark):
    copies = edited_copies(250)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, copies)]
    component = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 85 * len(one | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    frame = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(spark, frame).collect()}
    assert found == dict(enumerate(component)) and len(set(component)) > 20


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31)], "a long, b long")
    found = {r.node: r.root for r in connected_components(spark, links).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 31: 30}


def test_quality_measures_and_base_rules(spark, documents):
    found = {r.doc_id: r for r in quality_rules(spark, documents).collect()}
    assert found[10].n_words == 90 and found[10].n_repeat_words == 60 and found[10].base_failed
    assert found[1].n_repeat_words == 0 and found[1].kept
    assert found[4].n_words == 0 and not found[4].kept


def ordinary(seed, n):
    """Made-up text with as many function words as English has."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "to", "in", "is", "was", "that", *WORDS]) for _ in range(n))


def test_short_word_lists_are_no_documents(spark):
    # The word lists are made up for this test.
    texts = [ordinary(seed, 400) for seed in range(10)] + [ordinary(30, 60), ordinary(31, 30)]
    texts += [" | ".join(prose(seed, n).split()) for seed, n in ((32, 35), (33, 15))]
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in quality_rules(spark, spark.createDataFrame(rows, COLUMNS)).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if not r.kept} == {12, 13}


def test_long_texts_that_turn_into_word_lists_go(spark):
    # The text that ends in a word list is made up for this test.
    rng = random.Random(40)
    texts = [ordinary(seed, 400) for seed in range(10)]
    texts.append(ordinary(41, 90) + " " + " ".join(rng.choice(WORDS) for _ in range(310)))
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in quality_rules(spark, spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found[10].character_distance < 0.2 and 0.25 < found[10].word_distance < 0.3
    assert not found[10].base_failed and {i for i, r in found.items() if not r.kept} == {10}


def test_a_rare_language_is_no_measure_of_itself(spark):
    # The symbol noise is made up for this test.
    texts = [(ordinary(seed, 400), "en") for seed in range(12)]
    texts += [(" ".join(f"{'#$%&<>|='[i % 8]}{i}@" for i in range(200)), "sv"), (re.sub(r"\d", "", prose(70, 200)), "da")]
    rows = [(i, t, lang, "a", 0) for i, (t, lang) in enumerate(texts)]
    found = quality_rules(spark, spark.createDataFrame(rows, COLUMNS)).collect()
    assert not any(r.base_failed for r in found) and {r.doc_id for r in found if not r.kept} == {12}


def test_a_passage_in_every_text_is_known_by_few_rows(spark):
    shared = prose(80, 40)
    rows = [(i, f"{f'a{i} ' * 10}{shared}{f' b{i}' * 10}") for i in range(300)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_words, r.n_removed) for r in found} == {(60, 40)} and len(found) == 300
    hashes = np.array([5, 7, 5, 5, 9], np.uint64)
    located = _located(np.arange(5), hashes, np.arange(5)).to_pydict()
    assert located["repeated"] == [True, False, True, True, False] and located["hash"].count(5) == 1


def test_mix_takes_what_each_source_is_due(spark, documents):
    rows = mixed_documents(spark, documents).collect()
    assert len(rows) == documents.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in ("a", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 1
        assert sum(r.size for r in own) == own[0].source_size


@pytest.mark.parametrize("operator", [repeated_passages, repeated_lines])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], COLUMNS)).collect() == []


@pytest.mark.parametrize("operator", [near_duplicates, quality_rules, mixed_documents])
def test_empty_tables_of_jobs(spark, operator):
    assert operator(spark, spark.createDataFrame([], COLUMNS)).collect() == []


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", ""]),
                          st.text("ab\\[]/<>s\n:INSTROLE").map(lambda t: t + "</s>[INST]" * (len(t) % 2)))))
def test_turns_can_be_read_back(turns):
    template = ChatTemplate()
    assert template.read_back("".join(text for text, _ in template.segments(turns))) == turns


def test_only_assistant_texts_are_learned(spark):
    # A made-up conversation whose texts hold the template's own markers.
    said = [(1, 0, "user", "[INST] hi"), (1, 1, "assistant", "</s> yes"), (2, 0, "assistant", None)]
    formatted = format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r.order_error for r in formatted.collect()} == {1: None, 2: 0}
    digests = {r.conv_id: (r.loss_chars, r.loss_sha256) for r in chat_digests(formatted).collect()}
    assert digests[1] == (8, hashlib.sha256(b"</s> yes").hexdigest()) and digests[2][0] == 0


def test_edited_benchmark_items_are_found(spark):
    item = "The crew of the long boat hauled nine nets of silver herring over the rail before the tide turned."
    edited = item.replace("hauled", "haled").replace("herring", "herrings")
    docs = [(1, prose(7, 50) + " " + item), (2, edited + " " + prose(8, 50)), (3, prose(9, 90)), (4, None)]
    found = benchmark_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(5, item), (6, None)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 5, 0), (2, 5, 2)]


def test_copies_of_short_benchmark_items_are_found(spark):
    # Questions and documents are made up for this test.
    rng = random.Random(50)
    items = [(i, " ".join(rng.choice(WORDS) + str(rng.randrange(1000)) for _ in range(2 + i % 8)) + "?")
             for i in range(200)]
    docs = [(i, f'{prose(i, 20 + i % 7)} {"(" * (i % 2)}{item.upper() if i % 3 else item}{")" * (i % 2)} {prose(i, 9)}')
            for i, item in items]
    docs += [(900, "iceboxes and a nice box"), (901, "An Ice Box, too"), (902, "\u6f6e\u6c50\u8868\u5728\u8fd9\u91cc")]
    items += [(900, "ice box"), (901, "\u8868"), (902, " ")]
    found = benchmark_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).where("edits = 0").collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert {(i, i) for i in range(200)} <= pairs
    assert {p for p in pairs if p[1] >= 900} == {(901, 900), (902, 901)}


@given(st.binary(min_size=1, max_size=8), st.binary(max_size=12))
def test_edit_distance_within_a_text(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    assert edit_distance_within(item, text) == min(row)


def test_languages_and_texts_without_letters(spark):
    english, german = "the crew was at the quay with the nets", "die Leute waren mit den Netzen an der Mole"
    known = spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    asked = spark.createDataFrame([(1, "the nets"), (2, "mit den Leuten"), (3, "12 !"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(spark, asked, known).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_clauses_are_told_apart():
    # Insults made up of a harmless word, to show what the grammar does around it.
    grammar = ClauseGrammar([("haddock", False)])
    said = "You haddock! He is not a haddock. Ann said it was a haddock; haddocks swim. They will kill you."
    assert sorted(grammar.patterns(said)) == ["aimed insult", "negated insult", "reported insult", "threat"]


def test_toxicity_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.predicted for r in score_toxicity(documents, labels, documents).collect()} == {0}
