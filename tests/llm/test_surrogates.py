import random
import re
import time

from matchframe.llm import surrogates as sg

KEY = b"k" * 32
# All names, numbers, addresses and tokens here are made up for the test.
TEXT = ("Anna Schmidt wrote to jo.smith42@mail1.example.com from 10.20.30.40. Frau Schmidt's phone: +1 (487) 555-7209, "
        'card 4539 1488 0343 6467 or 4736962573099581; token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6". '
        "Иван Петров, DE89 3704 0044 0532 0130 00. Schmidt left.")


def test_kinds_formats_and_coreference():
    new, count = sg.replace(TEXT, KEY, {})
    found = {value for *_, value in sg.find(TEXT)}
    assert count == 14 - 1 and not any(v in new for v in found)
    assert re.sub(r"\d", "9", new[new.index("phone: "):][:25]) == "phone: +9 (999) 999-9999,"
    assert "+1 (" in new and "@mail1.example.com" in new and "DE" in new
    surname = sg.surrogate("surname latin", "Schmidt", KEY)
    assert new.count(surname) == 3
    assert new.split()[0] in sg.GIVEN["latin", "f"]
    assert re.search(r"[А-Я][а-я]+ [А-Я][а-я]+", new)[0].split()[0] in sg.GIVEN["cyrillic", "m"]
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4})", new)[1].replace(" ", "")
    assert sg._check_digit(card[:-1]) == int(card[-1])
    assert re.search(r'token = "[0-9a-f]{40}"', new)


def test_phones_of_other_formats():
    # Made-up numbers.
    for phone in ("+14155550132", "+33 6 12 34 56 78", "01 23 45 67 89", "01.23.45.67.89", "+34 612 34 56 78", "612 34 56 78",
                  "+44 (0)20 7946 0958", "+49 30/1234567", "+1(415)555-0132"):
        assert [x[2:] for x in sg.find(f"Call {phone}, please")] == [("phone", phone)]
        new = sg.surrogate("phone", phone, KEY)
        assert new != phone and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", phone)
        assert new[:2] == phone[:2] or phone[0] != "+"
    assert [x[2] for x in sg.find("+1 (415) 555-0132 10.20.30.40")] == ["phone", "address"]
    assert re.sub(r"\D", "", sg.surrogate("phone", "+1 415-555-0132", KEY)) == sg.surrogate("phone", "+14155550132", KEY)[1:]


def test_people_by_name_or_context():
    # Made-up people.
    for text, names in (("We met Priya Patel.", "Priya Patel"), ("Xochi Tlatoa said no.", "Xochi Tlatoa"),
                        ('"No," said Xochi Tlatoa.', "Xochi Tlatoa"), ("Best regards,\nXochi Tlatoa\n", "Xochi Tlatoa"),
                        ("From: Xochi Tlatoa <x>", "Xochi Tlatoa"), ("Then John F. O'Brien left", "John O'Brien"),
                        ("Zoe Smith-McDonald's car", "Zoe Smith-McDonald")):
        assert [v for *_, v in sg.find(text)] == names.split(), text
    for text in ("The White House said no.", "We saw Big Ben.", "South Korea said", "Dear Sir or Madam"):
        assert sg.find(text) == []


def test_plain_text_stays():
    for text in ("", "In 2024 we had 15 rooms, 3.5 on 12.4.2020.", "The The key is: here", "version 1.2.3", "a@b"):
        assert sg.replace(text, KEY, {}) == (text, 0)


def test_numbers_never_collide():
    for kind, values in (("phone", [f"{i:02}-{j}" for i in range(100) for j in range(10)]), ("address", [f"10.0.{i}.{j}" for i in range(9) for j in range(99)])):
        assert len({sg.surrogate(kind, v, KEY) for v in values}) == len(values)


def test_given_names_stay_apart(spark, monkeypatch):
    for (script, gender), names in sg.GIVEN.items():
        new = [sg.surrogate(f"given {script} {gender}", n, KEY) for n in names]
        assert len(set(new)) == len(names) and all(a != b for a, b in zip(names, new))
    # Made-up names; one syllable leaves 80 forms, so some of 25 collide.
    make = sg._name
    monkeypatch.setattr(sg, "_name", lambda number, script, syllables=1: make(number, script, 1))
    r = random.Random(2)
    names = sorted({"".join(r.choices("abcdefgh", k=8)).capitalize() for _ in range(25)})
    docs = spark.createDataFrame([(f"Mr. {n} Schmidt left",) for n in names], "text string")
    assert len({x.text for x in sg.replace_personal_data(docs, "key").collect()}) == len(names)


def test_collisions_are_drawn_again(spark, monkeypatch):
    # One syllable leaves 80 surnames, so 40 people must collide.
    make = sg._name
    monkeypatch.setattr(sg, "_name", lambda number, script, syllables=1: make(number, script, 1))
    r = random.Random(1)
    names = sorted({"".join(r.choices("abcdefgh", k=8)).capitalize() for _ in range(40)})
    docs = spark.createDataFrame([(i, f"Mr. {n} said so", "x") for i, n in enumerate(names)] + [(None, None, "x")],
                                 "doc_id long, text string, value string")
    got = {x.doc_id: x for x in sg.replace_personal_data(docs, "key").collect()}
    assert len({got[i].text for i in range(len(names))}) == len(names)
    assert got[None].text is None and got[0].value == "x" and got[0].n_replaced == 1
    assert sg.replace_personal_data(docs.limit(0), "key").count() == 0


def test_spellings_of_one_value_share_a_surrogate(spark):
    # Made-up addresses and account numbers.
    texts = ["Jo.Smith7@x.org", "jo.smith7@x.org", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "a@b.org+c@d.org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    a, b, c, d, e = [r.text for r in sg.replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert a == b != texts[1]
    assert c.replace(" ", "") == d != texts[3] and c.count(" ") == 5
    assert not {"a@b.org", "c@d.org"} & set(re.split(r"(?<=org)\+", e))


def test_long_texts_take_linear_time():
    names = " ".join(f"said Mr Smith{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}." for i in range(12_000))
    for text in ("a" * 1_000_000 + " jo@x.org", "x: " + "a-" * 500_000, "-" * 500_000 + "1@x.org", "@" * 300_000, names):
        start = time.perf_counter()
        sg.replace(text, KEY, {})
        assert time.perf_counter() - start < 20
