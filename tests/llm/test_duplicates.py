import hashlib
import re
from collections import defaultdict

from pixelflow.llm.exact_dedup import exact_groups
from pixelflow.llm.near_duplicates import similar_documents


def test_exact_groups_equal_a_dictionary_of_texts(documents, texts, no_documents):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc))
    want = {
        (doc, min(found)[1], len(found), doc == min(found)[1], hashlib.sha256(body.encode()).hexdigest())
        for body, found in groups.items()
        for _, doc in found
    }
    assert {tuple(row) for row in exact_groups(documents).collect()} == want
    assert exact_groups(no_documents).count() == 0


def test_similar_documents_equal_all_pairs(documents, texts, no_documents):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc: doc for doc in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    want = {(doc, len(own), component[doc]) for doc, own in sets.items()}
    assert len(links) > 20
    assert {tuple(row) for row in similar_documents(documents).collect()} == want
    assert similar_documents(no_documents).count() == 0
