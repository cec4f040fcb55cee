import os
import re
from collections import Counter

import pytest

from abundance.llm.licence_templates import NOTICES, OPENINGS, licence_templates
from abundance.llm.licences import cue_words, find_licences


def words(text):
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def dice(a, b):
    x, y = (Counter(zip(w, w[1:])) for w in (words(a), words(b)))
    return 2 * sum((x & y).values()) / max(1, sum(x.values()) + sum(y.values()))


def test_best_template_of_each_passage(spark):
    lines = [
        "Released under the MIT License.",
        "licensed under CC BY-NC 4.0",
        "This work is licensed under the GNU General Public License, version 3.",
        "This work is licensed under the GNU General Public License, version 2, or so",
        "the the the the the the",
        "The licence of this text is unknown.",
    ]
    expected = set()
    for i, line in enumerate(lines):
        best = min((-dice(line, t), licence) for licence, t in licence_templates())
        if -best[0] >= 0.85:
            expected.add((i, best[1], round(-best[0], 9)))
    docs = spark.createDataFrame([(i, f"Some words before it\n{x}\n\nand after") for i, x in enumerate(lines)],
                                 "doc_id long, text string")
    found = {(r._key, r.licence, round(r.similarity, 9)) for r in find_licences(docs, licence_templates()).collect()}
    assert found == expected
    assert {licence for _, licence, _ in found} >= {"MIT", "CC-BY-NC-4.0", "GPL-3.0", "GPL-2.0"}


def test_wrapped_notice_with_copyright_line(spark):
    wrapped = "\n".join(re.findall(r".{1,50}(?:\s|$)", " ".join(NOTICES["MIT"].split())))
    docs = spark.createDataFrame([(1, "Copyright (c) 2020 Somebody\n" + wrapped, "x")],
                                 "doc_id long, text string, licence string")
    row, = find_licences(docs, licence_templates()).collect()
    assert (row.licence, row.similarity) == ("MIT", 1.0)


def test_odd_rows(spark):
    line = "Released under the MIT License."
    docs = spark.createDataFrame([(None, line), (1, None), (2, ""), (3, "\n \n"), (4, line), (4, line), (5, "one")],
                                 "doc_id long, text string")
    found = find_licences(docs, licence_templates())
    assert sorted((r._key or 0, r.licence) for r in found.collect()) == [(0, "MIT"), (4, "MIT")]
    assert find_licences(docs.limit(0), licence_templates()).count() == 0
    assert find_licences(docs, []).count() == 0


def test_terms_after_a_copyright_statement(spark):
    docs = spark.createDataFrame([
        (1, "Copyright 2024 Jane Doe. Licensed under the MIT License."),
        (2, "Copyright (c) 2020 J. Doe. All rights reserved. Released under the ISC License"),
        (3, "Copyright (c) 2020 Somebody " + " ".join(NOTICES["MIT"].split())),
    ], "doc_id long, text string")
    found = {(r._key, r.licence, r.similarity) for r in find_licences(docs, licence_templates()).collect()}
    assert found == {(1, "MIT", 1.0), (2, "ISC", 1.0), (3, "MIT", 1.0)}


def test_notices_and_declarations_inside_longer_texts(spark):
    mit = NOTICES["MIT"].strip().replace("conditions:\n", "conditions:\n\n").replace("Software.\nTHE", "Software.\n\nTHE")
    gpl = NOTICES["GPL-3.0"].strip().replace("version. This", "version.\n\nThis").replace("details. You", "details.\n\nYou")
    comment = "\n".join(f" * {line}" for line in gpl.replace("more\ndetails. You", "more details.\n\nYou").split("\n"))
    code = "int main() {\n  return run(all, the, parts);\n}\n\nvoid stop() {}"
    docs = spark.createDataFrame([
        (1, f"A tool for gardens\n\nCopyright (c) 2020 Somebody\n\n{mit}\n\n{code}"),
        (2, f"/*\n{comment}\n */\n\n{code}"),
        (3, "Some words before it\nLicensed under the MIT License. See LICENSE for details.\nand after"),
        (4, "Some words before it. Released under the Apache\nLicense, Version 2.0. More words."),
    ], "doc_id long, text string")
    found = {(r._key, r.licence) for r in find_licences(docs, licence_templates()).collect()}
    assert found == {(1, "MIT"), (2, "GPL-3.0"), (3, "MIT"), (4, "Apache-2.0")}


def test_notices_and_full_texts_of_each_licence(spark):
    assert set(NOTICES) == {"AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC",
                            "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"}
    texts = [*NOTICES.items(), *OPENINGS.items()]
    docs = spark.createDataFrame([(i, f"Words before it.\n\n{t.strip()}\n\nThe text goes on with other words.")
                                  for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = find_licences(docs, licence_templates()).where("similarity = 1").collect()
    assert {(i, licence) for i, (licence, _) in enumerate(texts)} <= {(r._key, r.licence) for r in found}


def test_no_similar_passage_lacks_all_cue_words():
    """Takes out as many bigrams as a similar passage can lack, those with cue words first."""
    templates = [" ".join(words(t)) for _, t in licence_templates()]
    share = 0.85 / 1.15
    cues = set(cue_words(templates, share))
    assert not cues & {"the", "under", "of", "version"}
    for template in templates:
        pairs = list(zip(template.split(), template.split()[1:]))
        without = [p for p in pairs if not cues & set(p)]
        assert 2 * len(without) / (len(pairs) + len(without)) < 0.85


FILES = {"Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0", "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2",
         "GFDL-1.3": "GFDL-1.3", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0",
         "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}


def test_full_texts_of_this_machine_are_reported_as_themselves(spark):
    found = [(f, open(os.path.join("/usr/share/common-licenses", f)).read()) for f in FILES
             if os.path.exists(os.path.join("/usr/share/common-licenses", f))]
    if not found:
        pytest.skip("no licence texts on this machine")
    docs = spark.createDataFrame(found, "doc_id string, text string")
    best = {}
    for r in find_licences(docs, licence_templates()).orderBy("similarity").collect():
        best[r._key] = r.licence
    assert best == {f: FILES[f] for f, _ in found}
