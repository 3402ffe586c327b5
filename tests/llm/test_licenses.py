import re

import pytest

from woonwaarde.llm.licenses import license_templates, scan_licenses

SCHEMA = "doc_id long, text string, source string"
TEMPLATES = dict(license_templates()[:-11])


def scanned(spark, rows):
    return sorted((r["doc_id"], r["license"], r) for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect())


@pytest.mark.parametrize("name", ["MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "ISC"])
def test_finds_a_commented_text_at_its_place(spark, name):
    body = "\n".join(f" * {line}" for line in TEMPLATES[name].upper().splitlines())
    text = f"Größe und Übersicht, words before.\n{body}\nand words after"
    (doc, found, row), = scanned(spark, [(1, text, "a")])
    assert (doc, found, row["coverage"]) == (1, name, 1.0)
    first, last = (re.findall(r"[A-Za-z0-9]+", TEMPLATES[name])[k].upper() for k in (0, -1))
    assert text[row["start"] : row["end"]].startswith(first) and text[row["start"] : row["end"]].endswith(last)


def test_changed_words_lower_the_coverage_and_part_the_spans(spark):
    words = TEMPLATES["MIT"].split()
    changed = [("zebra" if i % 12 == 6 else w) for i, w in enumerate(words)]
    (_, found, row), = scanned(spark, [(1, " ".join(changed), "a")])
    assert found == "MIT" and 0.85 < row["coverage"] < 0.95 and len(row["spans"]) == sum(w == "zebra" for w in changed) + 1
    assert not scanned(spark, [(1, " ".join("zebra" if i % 2 else w for i, w in enumerate(words)), "a")])


def test_notices_match_word_by_word_and_every_copy_counts(spark):
    rows = [
        (1, "Released under the MIT License. " * 3, "a"),
        (2, "Licensed under CC BY-NC 4.0.", "a"),
        (3, "Released under the Acme License.", "a"),
        (4, "Licensed under CC BY-ND 4.0.", "a"),
        (5, "", "a"), (6, None, "a"), (None, "Licensed under the Apache License, Version 2.0.", None),
    ]
    found = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r["doc_id"] or 0, r["license"]) for r in found)) == [(0, "Apache-2.0"), (1, "MIT"), (1, "MIT"), (1, "MIT"), (2, "CC-BY-NC-4.0")]


def test_empty_table_and_own_templates(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, "the house rules apply to all", "a")], SCHEMA)
    assert [r["license"] for r in scan_licenses(rows, [("house", "House rules apply")]).collect()] == ["house"]
    with pytest.raises(Exception, match="fewer than"):
        scan_licenses(rows, [("short", "two words")]).collect()


@pytest.mark.parametrize("name", ["Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "CC0-1.0"])
def test_full_texts_get_their_own_name(spark, name):
    text = next(text for known, text in license_templates() if known == name)
    assert [(found, row["coverage"]) for _, found, row in scanned(spark, [(1, f"words before {text} words after", "a")])] == [(name, 1.0)]


def test_headers_of_related_licenses_get_their_own_name(spark):
    warranty = "This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {1} for more details."
    grant = "This {0} is free software; you can redistribute it and/or modify it under the terms of the {1} as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
    ends = ["if not, see <http://www.gnu.org/licenses/>.", "if not, write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"]
    kinds = [("program", "GNU General Public License", "2", "GPL-2.0"), ("program", "GNU General Public License", "3", "GPL-3.0"), ("library", "GNU Lesser General Public License", "2.1", "LGPL-2.1"),
             ("library", "GNU Lesser General Public License", "3", "LGPL-3.0"), ("program", "GNU Affero General Public License", "3", "AGPL-3.0")]
    rows, names = [], []
    for *words, name in kinds:
        for end in ends:
            rows.append((len(rows), f"{grant} {warranty} You should have received a copy of the {{1}} along with this {{0}}; {end}".format(*words), "a"))
            names.append(f"{name}-or-later")
    assert [found for _, found, _ in scanned(spark, rows)] == names
