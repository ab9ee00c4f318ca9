import re

from matchframe.llm.license_scan import license_scan

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def brute(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if tuple(words[i:i + len(phrase)]) == phrase]
    places = [i for i, _ in hits]
    return (len(words), len(hits), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in hits})))


def test_phrases_and_templates(spark):
    texts = [None, "", "MIT License", "license", "x\nLicensed under the Apache License, Version 2.0.\ny", "mit\nLICENSE mit-license é",
             "general public license, General.Public.License the apache license", "public license mit general license",
             "All rights reserved.", "all was reserved", "released under this MIT licence", "plain words only",
             "a b\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the Software), to deal in the Software without restriction", "É" * 50_000]
    rows = [(i or None, t, 5) for i, t in enumerate(texts)] + [(3, "license", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    got = license_scan(docs).collect()
    assert len(got) == len(rows)
    found = {x.doc_id: x for x in got}
    for i, text in enumerate(texts):
        assert tuple(found[i or None])[1:6] == brute(text), text
    assert [found[i].labels for i in (2, 4, 8, 9, 11, 12)] == ["mit", "apache", "reserved", "", "", "mit"]
    assert found[12].n_base == 0 and 0.8 <= found[12].score <= 1 and found[11].score == 0
    assert license_scan(docs.limit(0)).count() == 0


def test_short_forms_and_names(spark):
    texts = {"Licensed under CC BY-NC 4.0.": "cc", "CC BY-SA 3.0": "cc", "Released under the Apache License.": "apache",
             "Released under the BSD License.": "bsd", "BSD 3-Clause": "bsd", "Released under the MIT License.": "mit",
             "cc: Ann, by mail": "", "released under the new license": ""}
    got = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {x.doc_id: x.labels for x in got} == dict(enumerate(texts.values()))


def test_notices_over_several_lines(spark):
    texts = [" * Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software and associated "
             "documentation files (the\n * \"Software\"), to deal in the Software without restriction, including",
             "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
             "following conditions\n# are met:", "Licensed under the Apache\nLicense, Version 2.0", "All rights\r\nreserved"]
    docs = spark.createDataFrame([(i, "word " * 50 + t + " word" * 50) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [x.labels for x in license_scan(docs).orderBy("doc_id").collect()] == ["mit", "bsd", "apache", "reserved"]
