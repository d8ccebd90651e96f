"""Near duplicates, repeats, neighbours, surrogates and mixing, against plain versions on small rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import chunks, forest, mixing, pii, simhash, suffixes
from starmart.llm.components import local_labels

TEXTS = "doc_id long, text string"


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(3)
    for _ in range(3_000):
        text = [rng.randint(0, rng.choice([0, 1, 2, 9])) for _ in range(rng.randint(0, 14))]
        assert suffixes.suffix_array(text) == sorted(range(len(text) + 1), key=lambda i: text[i:])


def without_repeats(rows, length):
    """Plain version: look every string up among all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - length + 1):
            if data[at: at + length] in seen:
                gone.update(range(at, at + length))
            seen.add(data[at: at + length])
        left = bytes(b for i, b in enumerate(data) if i not in gone)
        out[doc_id] = (len(data), len(gone), hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("crowded", [2_000, 3])
def test_repeated_strings_are_removed_to_the_byte(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    rng = random.Random(5)
    words = ["a" * rng.randint(1, 9) + rng.choice("bcdéx") * rng.randint(1, 4) for _ in range(40)]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "a" * 1000), (3, "ab" * 400 + "a" * 300), (4, base[0]), (5, base[0]), (6, "short"), (7, "short")]
    rows += [(i, "".join(b[rng.randint(0, 100):][: rng.randint(20, 400)] for b in rng.choices(base, k=rng.randint(1, 5)))) for i in range(8, 70)]
    docs = spark.createDataFrame(rows, TEXTS).repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in suffixes.without_repeats(docs).collect()}
    assert found == without_repeats(rows, 100)


def test_copies_of_a_segment_are_sorted_once_even_if_the_filter_is_full(spark, monkeypatch):
    rng = random.Random(12)
    def own(n):
        return "".join(rng.choices("abcdefghijklmnop", k=n))
    passage, around = own(150), [(own(60), own(60)) for _ in range(3)]
    rows = [(i, own(50) + a + passage + b) for i in range(200) for a, b in [around[i % 3]]]
    real = suffixes.repeated_strings

    def checked(segment, anchor, first, length):
        assert len({(s, a, f[-1]) for s, a, f in zip(segment, anchor, first)}) == len(segment), "copies are sorted together"
        return real(segment, anchor, first, length)

    monkeypatch.setattr(suffixes, "repeated_strings", checked)
    monkeypatch.setattr(suffixes, "bitmap", lambda keys: np.full(1 << 24, 255, dtype=np.uint8))
    same = [(None, own(30) + around[0][0] + passage + own(40))] * 100
    docs = spark.createDataFrame(rows + same, TEXTS).repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in suffixes.without_repeats(docs).where("doc_id IS NOT NULL").collect()}
    assert found == without_repeats(rows, 100)


def test_strings_of_one_anchor_meet_however_spark_splits_large_joins(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "CROWDED", 60)
    rng = random.Random(21)
    def own(n):
        return "".join(rng.choices("abcdefghijklmnop", k=n))
    passages = [(own(60), [own(45) for _ in range(n)]) for n in [12] + [6] * 12]  # the first has more surroundings than are sorted together
    rows = [(i, own(30) + rng.choice(sides) + passage + rng.choice(sides) + own(30)) for i in range(900) for passage, sides in [passages[i % 13 * (i % 3 > 0)]]]
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in suffixes.without_repeats(spark.createDataFrame(rows, TEXTS).repartition(6)).collect()}
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert found == without_repeats(rows, 100)


def test_a_common_passage_travels_once_for_many_documents():
    rng = random.Random(4)
    def own(n):
        return "".join(rng.choices("abcdefghijklmnop", k=n))
    passage = own(3_000)
    def moved(n):
        batch = pa.RecordBatch.from_pydict({"doc_id": [*range(n)], "tie": [*range(n)], "text": [own(9) + passage for _ in range(n)]})
        parts, packed = suffixes.spots(batch, np.zeros(1 << 24, dtype=np.uint8), 100)
        assert len(parts) == len(packed) == len(set(parts))
        return sum(map(len, packed)) // suffixes.SPOT.itemsize
    one = moved(1)
    assert one > 50 and moved(101) < one + 100 * 6


def test_equal_rows_and_rows_without_id(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (6, text), (6, text), (7, text)], TEXTS)
    for operator in (suffixes, chunks):
        left = operator.without_repeats(docs, with_text=True).collect()
        assert len(left) == 4 and [r.doc_id for r in left if r.text] == [6]
        assert operator.without_repeats(docs.limit(0)).count() == 0


def test_chunks_find_a_shared_passage_wherever_it_stands(spark):
    rng = random.Random(8)
    def own(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    passage = own(80)
    docs = spark.createDataFrame([(1, own(30) + passage + own(30)), (2, own(7) + passage + own(50)), (3, own(100)), (4, None), (5, "")], TEXTS)
    gone = {r.doc_id: r.n_removed for r in chunks.without_repeats(docs).collect()}
    assert gone[1] == gone[3] == gone[4] == gone[5] == 0 and 0.5 * len(passage) < gone[2] <= len(passage)


def test_short_repeated_passages_are_found(spark):
    rng = random.Random(4)
    def own(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 6))) for _ in range(n))
    passages = [own(51) for _ in range(300)]
    rows = [(i, f"{own(30)} {p} {own(20)}") for i, p in enumerate(passages)] + [(1000 + i, f"{own(17)} {p} {own(40)}") for i, p in enumerate(passages)]
    gone = {r.doc_id: r.n_removed for r in chunks.without_repeats(spark.createDataFrame(rows, TEXTS)).collect()}
    assert not any(gone[i] for i in range(300)) and all(gone[1000 + i] <= len(p) + 2 for i, p in enumerate(passages))
    assert sum(gone[1000 + i] > 0 for i in range(300)) >= 297


def test_near_duplicates_are_the_components_of_close_fingerprints(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = [(0, None), (1, " "), (2, "one Two"), (3, "ONE two")]
    for i in range(60):
        text = rng.choices(words, k=150)
        for _ in range(rng.choice([1, 1, 2, 30])):
            text[rng.randrange(150)] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, TEXTS)
    groups = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = np.array([simhash.fingerprint(t or "") for _, t in rows]).view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 4)
    assert [groups[i].component_id for i in range(len(rows))] == local_labels(len(rows), a, b).tolist()
    kept = simhash.representatives(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({g.component_id for g in groups.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_within_a_crowded_file_connect_all_close_fingerprints():
    rng = np.random.default_rng(1)
    bits = np.unique(np.uint64(0xF0F0) ^ (np.uint64(1) << rng.integers(0, 64, (400, 5), dtype=np.uint64)).sum(axis=1, dtype=np.uint64))
    a, b = simhash._clump(bits, 4)
    mine = local_labels(len(bits), np.searchsorted(bits, a), np.searchsorted(bits, b))
    x, y = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 4)
    assert (mine == local_labels(len(bits), x, y)).all()


def test_neighbours_reach_the_recall_and_exact_scores(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1_500, 16))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (None, [1.0] * 16), (9020, [1.0, None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in forest.neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1_500, 20)) and all(len(v) == 20 for v in found.values())
    best = {q: [i for i in np.lexsort((range(1_500), -np.round(vectors @ vectors[q], 9))) if i != q][:20] for q in found}
    assert np.mean([len(set(best[q]) & set(found[q])) / 20 for q in found]) >= 0.9
    assert found[100] == best[100]
    assert forest.neighbours(table.limit(0), table).count() == 0


def test_neighbours_are_the_same_however_many_parts_are_searched(spark, monkeypatch):
    vectors = np.random.default_rng(7).standard_normal((300, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(forest, "PART", 20)  # several parts of the vectors and of the queries
    found = {(r.query_id, r["rank"]): r.vec_id for r in forest.neighbours(table, table.where("vec_id % 3 = 0"), k=5).collect()}
    nearest = {q: [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:5] for q in range(0, 300, 3)}
    assert found == {(q, n + 1): i for q, best in nearest.items() for n, i in enumerate(best)}


def test_surrogates_keep_type_format_and_references(spark):
    """The persons, addresses and numbers are made up for this test."""
    rows = [(1, "Mail Bob.Smith9@mail.Example.com or bob.smith9@mail.example.com, +1 (017) 555-7713 / +1 017 555 7713."),
            (2, "Mr. John Smith met Mrs Anna Jones and Mr Smith at 10.20.30.40; card 4111 1111 1111 1111."), (3, None), (4, ""), (5, "Version 2.0 of 2024-01-02"),
            (6, "token 04dbebab91ab85687d33eeaaf9ac699e1188f962"), (1, "г-жа Анна Петрова")]
    rows += [(100 + i, f"call +1 (555) 010-{i:04d}") for i in range(500)]
    docs = spark.createDataFrame(rows, TEXTS)
    done = pii.anonymized(docs, key="k").collect()
    new = {(r.doc_id, bool(r.text and r.text.startswith("г"))): r.text for r in done}
    first = re.fullmatch(r"Mail (\S+@\S+\.com) or (\S+@\S+\.com), \+1 (\(\d{3}\) \d{3}-\d{4}) / \+1 (\d{3} \d{3} \d{4})\.", new[1, False])
    assert first[1].lower() == first[2] != "bob.smith9@mail.example.com" and re.sub(r"\D", "", first[3]) == first[4].replace(" ", "")
    second = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs (\w+) \w+ and Mr (\w+) at [\d.]+; card ([\d ]{19})\.", new[2, False])
    assert second[1] in pii.GIVEN["male", False] and second[3] in pii.GIVEN["female", False] and second[2] == second[4] != "Smith"
    digits = [int(d) for d in second[5].replace(" ", "")][::-1]
    assert sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) in range(0, 200, 10)
    assert new[3, False] is None and new[4, False] == "" and new[5, False] == rows[4][1] and re.fullmatch("token [0-9a-f]{40}", new[6, False])
    assert re.fullmatch("г-жа [А-Я][а-я]+ [А-Я][а-я]+", new[1, True])
    phones = [r.text for r in done if (r.doc_id or 0) >= 100]
    assert len(set(phones)) == 500 and not set(phones) & {t for _, t in rows}
    assert pii.anonymized(docs.limit(0), key="k").count() == 0


@pytest.mark.parametrize("form", [
    "0171 2345678", "06 12 34 56 78", "(030) 1234567", "01712345678", "123-45-6789", "2001:db8:0:1:1:1:1:1", "2001:DB8::8a2e:370",
    "fe80::12ab", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"])
def test_forms_of_personal_data(spark, form):
    """The numbers and addresses are made up or published examples."""
    row = pii.anonymized(spark.createDataFrame([(1, f"It is {form}, OK.")], TEXTS), key="k").first()
    new = row.text[6:-5]
    assert row.n_replaced == 1 and row.text == f"It is {new}, OK." and new != form
    assert [re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", x)) for x in (new, form)] == [re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", form))] * 2
    if form[:2] in ("DE", "GB"):
        account = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_dates_times_and_code_are_no_personal_data(spark):
    text = "On 01.02.2024 12:30:45 or 05/06/2024 10:00, std::vector and a::b, 0.123456789, ISBN 0-306-4, room 0123."
    row = pii.anonymized(spark.createDataFrame([(1, text)], TEXTS), key="k").first()
    assert (row.text, row.n_replaced) == (text, 0)


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 300)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "x", "tiny"), (3, rows[3][1], rows[3][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    taken = mixing.taken(docs, block=16).collect()
    assert sorted(map(tuple, taken), key=repr) == sorted(map(tuple, mixing.taken(docs.repartition(7), block=16).collect()), key=repr)
    assert len(taken) == len(rows) and all(r.taken <= 3 * r.size for r in taken)
    total, by = sum(r.size for r in taken), {}
    for r in taken:
        by.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(t for _, t in by) == pytest.approx(total)
    for (size, target), words in by.items():
        assert target <= 3 * size + 1e-6 and abs(sum(words) - target) <= max(32, 0.01 * target)
    mixed = mixing.mixture(docs, block=16)
    assert mixed.columns == docs.columns
    assert mixing.taken(docs.limit(0)).count() == mixing.mixture(docs.limit(0)).count() == 0


def test_texts_of_the_mix_are_unbroken_and_add_up(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"{i}:{n}" for n in range(rng.randint(0, 400))), "hot" if i % 8 else "rare") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = {}
    for r in mixing.mixture(docs, block=16).collect():
        at = [int(w.split(":")[1]) for w in r.text.split()]
        assert at == list(range(at[0], at[0] + len(at))) and r.text.split()[0].startswith(f"{r.doc_id}:")
        words[r.doc_id] = words.get(r.doc_id, 0) + len(at)
    taken = {r.doc_id: r.taken for r in mixing.taken(docs, block=16).collect() if r.taken}
    assert words == taken and any(0 < n < len(rows[i][1].split()) for i, n in taken.items())


def test_permutation_maps_one_to_one(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 7, 1000):
        got = [r[0] for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("k"))).collect()]
        assert sorted(got) == list(range(n))


def test_names_keep_their_families_and_never_take_real_ones(spark):
    """All persons and numbers are made up for this test."""
    short = [c + v for c in "BCDFGHJKLMNPRSTVWZ" for v in "aeiou"]
    rows = [(1, "Mr John Smith came. Mr Smith sat."), (2, "Mrs Smith left."), (3, "John Smith, Dr Jane Doe and Prof. Ada Byron; Mary O'Brien"), (4, "Dr. Doe")]
    docs = spark.createDataFrame(rows + [(10 + i, f"Mr {name}") for i, name in enumerate(short)], TEXTS)
    new = {r.doc_id: r.text for r in pii.anonymized(docs, key="k").collect()}
    first = re.fullmatch(r"Mr (\w+) (\w+) came\. Mr (\w+) sat\.", new[1])
    third = re.fullmatch(r"(\w+) (\w+), Dr (\w+) (\w+) and Prof\. (\w+) (\w+); (\w+) (\w'\w+)", new[3])
    family = new[2].split()[1]
    assert first[2] == first[3] == third[2] == family != "Smith" and third[1] == first[1] != "John" and new[4] == f"Dr. {third[4]}"
    assert third[3] in pii.GIVEN["female", False] and not {"Jane", "Doe", "Ada", "Byron", "Mary", "O'Brien"} & set(third.groups())
    families = [new[10 + i].split()[1] for i in range(len(short))]
    assert len({*families, family}) == len(short) + 1 and not set(families) & set(short)


@pytest.mark.parametrize(("before", "form"), [
    ("tel ", "555-0134"), ("Passport no. ", "C01234567"), ("lives at ", "12 Old Mill Road"), ("born ", "1980-02-29"), ("date of birth: ", "31.12.1979"), ("born on ", "12/31/1979")])
def test_what_only_its_surroundings_tell(spark, before, form):
    """The numbers, dates and addresses are made up."""
    row = pii.anonymized(spark.createDataFrame([(1, f"{before}{form}, OK.")], TEXTS), key="k").first()
    new = row.text[len(before): -5]
    assert row.n_replaced == 1 and row.text == f"{before}{new}, OK." and new != form
    assert re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", new)) == re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", form))


def test_columns_of_any_name_pass_through(spark):
    """The address is made up."""
    names = ["_a", "_b", "_new", "_id", "_none", "_tie", "_key", "_size", "_text", "row", "a", "b", "new", "tie", "key", "parts", "size"]
    rows = [(i, f"Mail x{i}@example.com " + "word " * 40, "s", *range(len(names))) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    for done in (pii.anonymized(docs, key="k").drop("n_replaced"), simhash.representatives(docs), mixing.mixture(docs)):
        assert done.columns == docs.columns
        found = done.collect()
        assert found and all([r[n] for n in names] == list(range(len(names))) for r in found)
