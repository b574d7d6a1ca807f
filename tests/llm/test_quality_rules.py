"""Text counts by brute force, and the language model's probabilities."""

import re
from collections import Counter

import numpy as np

from invoicelake.llm import quality_rules as q
from invoicelake.llm.quality_rules import document_quality, keep_good_documents


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(documents, odd_texts):
    texts = [*odd_texts, "a line\na line\n a line\n\n\n#1 <b> & 5% |", "one two three four five six seven eight nine " * 2]
    found = document_quality(documents(texts, extra=["features", "band"])).collect()
    assert {r.doc_id: tuple(r.features)[:5] for r in found} == {i: counts(t) for i, t in enumerate(texts)}
    assert all(r.base_failed and not r.kept for r in found if r.features.n_words < 20)


def test_probabilities_of_every_context_add_up_to_one():
    grams = np.random.default_rng(1).integers(0, 1 << 20, 4_000)
    grams, n = np.unique(np.concatenate([grams, grams[:900], grams[:300], grams[:90]]), return_counts=True)
    model = q.kneser_ney(grams, n)
    for context in [*(grams[:5] >> 5), 12_345]:
        after = (int(context) << 5) + np.arange(32)
        assert np.isclose(np.exp(q._look_up(model, after)).sum(), 1, atol=1e-4)


def test_prose_stays_and_noise_goes(documents):
    draw = np.random.default_rng(2)
    syllables = ["an", "ber", "co", "den", "el", "for", "gi", "hal"]
    prose = [" ".join("".join(draw.choice(syllables, 2)) for _ in range(90)) for _ in range(60)]
    noise = ["".join(draw.choice(list("qxzjk#&*$ 0123456789"), 600)) for _ in range(2)]
    kept = keep_good_documents(documents([*prose, *noise], extra=["kept"])).collect()
    assert sorted(r.doc_id for r in kept) == list(range(60))
    assert kept[0].kept == "made up"


def test_noise_in_a_part_of_the_text_counts(documents):
    draw = np.random.default_rng(3)
    syllables = ["an", "ber", "co", "den", "el", "for", "gi", "hal"]
    prose = [" ".join("".join(draw.choice(syllables, 2)) for _ in range(90)) for _ in range(62)]
    # Made-up damage: the last third of two texts is random characters.
    damaged = [text[:350] + "".join(draw.choice(list("qxzjk#&*$ 0123456789"), 170)) for text in prose[60:]]
    kept = keep_good_documents(documents([*prose[:60], *damaged])).collect()
    assert sorted(r.doc_id for r in kept) == list(range(60))


def pairs_of(text):
    """Each word of a text with the word before it."""
    words = (text or "").split()
    return list(zip([None, *words], words))


def test_perplexity_equals_brute_force(documents):
    draw = np.random.default_rng(4)
    words = ["ab", "Abc", "b,", "c1d", "été", "x" * 40, "#", "of"]
    texts = [(i, " ".join(draw.choice(words, draw.integers(0, 40))), ["en", "fr", None][i % 3]) for i in range(40)]
    texts += [(40, None, "en"), (41, "only here", "zz"), (42, "new\nwords 7", "en")]
    grams = Counter()
    for _, text, _ in texts:
        symbols = [int(s) for s in q._FOLD[list((text or "").encode())]]
        grams.update(sum(s << 5 * (3 - j) for j, s in enumerate(symbols[i: i + 4])) for i in range(len(symbols) - 3))
    model = q.kneser_ney(np.array(sorted(grams)), np.array([grams[g] for g in sorted(grams)]))

    def spelling(word):
        symbols = [27, 27, 27, *q._FOLD[list(word.encode())], 27]
        packed = [sum(int(s) << 5 * (3 - j) for j, s in enumerate(symbols[i: i + 4])) for i in range(len(symbols) - 3)]
        return np.exp(q._look_up(model, np.array(packed)).sum())

    for r in document_quality(documents(texts)).collect():
        own = pairs_of(texts[r.doc_id][1])
        if not own:
            assert r.features.log_perplexity is None and r.features.word_surprise is None
            continue
        pairs = Counter(pair for _, text, lang in texts if lang == r.lang for pair in pairs_of(text))
        words = Counter()
        for (_, word), n in pairs.items():
            words[word] += n

        def level(seen, lower):
            """The probability of each thing in ``seen``, and the discounts."""
            cut = q.discounts([sum(n == i for n in seen.values()) for i in (1, 2, 3, 4)])
            left, total = sum(cut[min(n, 3)] for n in seen.values()), sum(seen.values())
            return {x: (n - cut[min(n, 3)] + left * lower(x)) / total for x, n in seen.items()}, cut

        alone, _ = level(words, spelling)
        following, _ = level(Counter(word for _, word in pairs), spelling)
        _, cut = level(pairs, lambda pair: 0)

        def after(before, word):
            known = [n for (first, _), n in pairs.items() if first == before]
            n, left = pairs[before, word], sum(cut[min(n, 3)] for n in known)
            return (n - cut[min(n, 3)] + left * following[word]) / sum(known)

        for score, logs in (
            ("log_perplexity", [-np.log(after(*pair)) for pair in own]), ("word_surprise", [-np.log(alone[word]) for _, word in own]),
        ):
            assert np.isclose(r.features[score], np.mean(logs), rtol=1e-3)
            assert np.isclose(r.features[f"{score}_error"], np.std(logs) / np.sqrt(len(own)), rtol=1e-2, atol=1e-3)


def test_ordinary_words_in_no_order_go(documents):
    draw = np.random.default_rng(6)
    words = [a + b for a in ("an", "ber", "co", "den", "el", "for", "gi", "hal") for b in ("an", "ber", "co", "den", "el", "for", "gi", "hal")]
    follows = {word: draw.choice(words, 3) for word in words}
    prose = []
    for _ in range(200):
        text = [draw.choice(words)]
        while len(text) < 150:
            text.append(draw.choice(follows[text[-1]]))
        prose.append(text)
    # Made-up lists: the words of two texts, shuffled.
    lists = [draw.permutation(text) for text in prose[:2]]
    kept = keep_good_documents(documents([" ".join(text) for text in [*prose, *lists]])).collect()
    assert sorted(r.doc_id for r in kept) == list(range(200))


def test_noise_in_other_scripts_goes_however_rare_the_language(documents):
    draw = np.random.default_rng(5)
    latin = [(i, " ".join("".join(draw.choice(["an", "ber", "co", "den", "el"], 2)) for _ in range(400)), "en") for i in range(300)]
    greek = ["".join(draw.choice(["αν", "βερ", "κο", "δεν", "ελ", "φορ"], 2)) for _ in range(30)]
    prose = [(1_000 + i, " ".join(draw.choice(greek, 60)), "el") for i in range(30)]
    # Made-up noise: random letters of the same script in words of the same length.
    noise = [(2_000 + i, " ".join("".join(draw.choice(list("αβγδεζηθικλμνξοπρστυφχψω"), 5)) for _ in range(60)), "el") for i in range(2)]
    for rest in ([], latin):
        kept = {r.doc_id for r in keep_good_documents(documents([*rest, *prose, *noise])).where("lang = 'el'").collect()}
        assert kept == {d for d, _, _ in prose}


def test_no_documents(documents):
    assert document_quality(documents([])).collect() == []


def test_documents_without_a_language_are_judged(documents):
    found = document_quality(documents([(1, "some words here", None), (2, "more words there", "xx")])).collect()
    assert len(found) == 2
