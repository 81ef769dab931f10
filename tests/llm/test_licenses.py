import math
import random
import textwrap
from collections import Counter

import numpy as np
import pytest

from ratelake.llm.license_templates import LicenseTemplate, default_templates
from ratelake.llm.licenses import scan_licenses
from ratelake.llm.notices import extract_terms
from tests.llm.corpus import make_df, to_sorted_tuples, generate_prose

FILES_SCHEMA = "doc_id long, path string, text string"
TEMPLATES_BY_LENGTH = sorted(
    default_templates(), key=lambda template: len(template.text)
)
FULL_LICENSE_TEXTS = {t.license: t.text for t in TEMPLATES_BY_LENGTH}
SHORT_LICENSE_TEXTS = {
    t.license: " ".join(t.text.split())
    for t in TEMPLATES_BY_LENGTH
    if len(t.text) < 2_000
}


def as_comment(text):
    return "".join(f"# {line}\n" for line in textwrap.wrap(text, 60))


def test_detects_notices_and_inherits_from_nearest_license_file(spark):
    # The copyright holders are fictional.
    mit = f"Copyright 2020 Ana Example\nAll rights reserved.\n\n{SHORT_LICENSE_TEXTS['MIT']}"
    header = (
        as_comment(f"Copyright 2021 Example Ltd. {SHORT_LICENSE_TEXTS['Apache-2.0']}")
        + "\nimport os\n"
    )
    tree = [
        ("p/LICENSE", mit, "MIT", "license_file", "p/LICENSE"),
        ("p/a.py", generate_prose(1, 50), "MIT", "inherited", "p/LICENSE"),
        ("p/x/y/z/b.py", None, "MIT", "inherited", "p/LICENSE"),
        ("p/x/c.py", header, "Apache-2.0", "header", "p/x/c.py"),
        ("p/x/license.py", "", "MIT", "inherited", "p/LICENSE"),
        (
            "p/gpl/COPYING.txt",
            SHORT_LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "license_file",
            "p/gpl/COPYING.txt",
        ),
        (
            "p/gpl/deep/d.c",
            "the license of the version",
            "GPL-2.0",
            "inherited",
            "p/gpl/COPYING.txt",
        ),
        (
            "p/own/LICENCE.md",
            generate_prose(2, 80),
            "NOASSERTION",
            "license_file",
            "p/own/LICENCE.md",
        ),
        ("p/own/e.c", "", "NOASSERTION", "inherited", "p/own/LICENCE.md"),
        (
            "q/LICENSE-1",
            "All rights reserved.",
            "LicenseRef-Proprietary",
            "license_file",
            "q/LICENSE-1",
        ),
        (
            "q/LICENSE-2",
            "All rights reserved.",
            "LicenseRef-Proprietary",
            "license_file",
            "q/LICENSE-2",
        ),
        ("q/f.c", "", "LicenseRef-Proprietary", "inherited", "q/LICENSE-2"),
        ("pp/g.c", generate_prose(3, 50), None, "none", None),
        (
            "h.txt",
            generate_prose(4, 30_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "h.txt",
        ),
        (None, "Released under the MIT License.", "MIT", "header", None),
        (None, None, None, "none", None),
    ]
    rows = [*enumerate(tree), (1, tree[1]), (None, tree[0])]
    result_df = scan_licenses(
        make_df(spark, [(i, *file[:2]) for i, file in rows], FILES_SCHEMA)
    )
    expected = ((i, file[0], *file[2:]) for i, file in rows)
    assert to_sorted_tuples(
        result_df.drop("similarity", "disputed")
    ) == to_sorted_tuples(expected)


def detect_file_licenses(spark, files, num_filler_files=0):
    """Return each file's license by path, scanning alongside `num_filler_files` prose files."""
    filler = {
        f"other/{n}": f"This is the work of a {generate_prose(n, 9)}"
        for n in range(num_filler_files)
    }
    rows = [(i, *file) for i, file in enumerate((files | filler).items())]
    results = scan_licenses(make_df(spark, rows, FILES_SCHEMA)).collect()
    return {row.path: row.license for row in results if row.path in files}


# Notices with real-world wording that differs from the templates. Copyright holders are fictional.
CC_NOTICE_TEMPLATE = "This article is licensed under the Creative Commons {} License."
GNU = """Example is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, version {}."""
HEADERS = [
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("Text licensed under CC-BY-ND 3.0", "CC-BY-ND-3.0"),
    (
        CC_NOTICE_TEMPLATE.format(
            "Attribution-NonCommercial-ShareAlike 4.0 International"
        ),
        "CC-BY-NC-SA-4.0",
    ),
    (
        CC_NOTICE_TEMPLATE.format("Attribution-NoDerivatives 4.0 International"),
        "CC-BY-ND-4.0",
    ),
    (
        CC_NOTICE_TEMPLATE.format("Attribution Non-Commercial No Derivatives 3.0"),
        "CC-BY-NC-ND-3.0",
    ),
    (CC_NOTICE_TEMPLATE.format("Attribution 4.0"), "CC-BY-4.0"),
    (CC_NOTICE_TEMPLATE.format("Attribution 2.5"), "NOASSERTION"),
    ("See http://creativecommons.org/licenses/by-nc/4.0/", "CC-BY-NC-4.0"),
    (GNU.format("Affero General", 3), "AGPL-3.0"),
    (GNU.format("Lesser General", 2.1), "LGPL-2.1"),
    (GNU.format("Lesser General", 3), "LGPL-3.0"),
    (GNU.format("General", 2), "GPL-2.0"),
    (GNU.format("General", "unknown"), "NOASSERTION"),
    ("Released under the GPLv3.", "GPL-3.0"),
    ("SPDX-License-Identifier: GPL-2.0", "GPL-2.0"),
    ("SPDX-License-Identifier: (EUPL-1.2 OR GPL-2.0+) */", "(EUPL-1.2 OR GPL-2.0+)"),
    (
        f"{SHORT_LICENSE_TEXTS['MIT']} The Software shall be used for Good, not Evil.",
        "NOASSERTION",
    ),
    (f"{SHORT_LICENSE_TEXTS['Apache-2.0']} Not for commercial use.", "NOASSERTION"),
    (f"All rights reserved. {SHORT_LICENSE_TEXTS['BSD-2-Clause']}", "BSD-2-Clause"),
    (
        "Unauthorized copying of this file is strictly prohibited.",
        "LicenseRef-Proprietary",
    ),
]


@pytest.mark.parametrize("others", [0, 3_000])
def test_distinguishes_related_licenses_in_headers(spark, others):
    files = {
        f"p/{n}.py": as_comment(text) + "\nimport os\n"
        for n, (text, _) in enumerate(HEADERS)
    }
    licenses = detect_file_licenses(
        spark, files | {"p/LICENSE": FULL_LICENSE_TEXTS["MIT"]}, others
    )
    assert [
        (text, licenses[path]) for path, (text, _) in zip(files, HEADERS)
    ] == HEADERS


@pytest.mark.parametrize("others", [0, 3_000])
def test_classifies_every_template_correctly(spark, others):
    expected, files = {}, {}
    for i, template in enumerate(default_templates()):
        text = (
            template.text if len(template.text) > 2_000 else as_comment(template.text)
        )
        for path in (f"{i}/LICENSE", f"code/{i}.c"):
            files[path], expected[path] = (
                f"Copyright 2020 Ana Example\n\n{text}",
                template.license,
            )
    assert detect_file_licenses(spark, files, others) == expected


def test_modified_license_text_is_not_classified_as_original(spark):
    # Approximate the AGPL by renaming the GPL and dropping its last paragraph, on libraries.
    affero = (
        FULL_LICENSE_TEXTS["GPL-3.0"]
        .rpartition("\n\n")[0]
        .replace("GNU General", "GNU Affero General")
    )
    files = {
        "a/LICENSE": affero.replace("GNU GENERAL", "GNU AFFERO GENERAL"),
        "b/LICENSE": f"Commons Clause License Condition v1.0\n\n{FULL_LICENSE_TEXTS['Apache-2.0']}",
        "c/LICENSE": f"All rights reserved.\n\n{generate_prose('own terms', 200)}",
        "d/LICENSE": "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-2.0",
    }
    licenses = detect_file_licenses(spark, files)
    assert [licenses[path] for path in files] == ["AGPL-3.0", *["NOASSERTION"] * 3]


def test_recognizes_common_license_filenames(spark):
    license_names = [
        "COPYING.LESSER",
        "LICENSE-GPL-2.0.txt",
        "MIT-LICENSE",
        "licence.md",
        "COPYING3.LIB",
    ]
    other_names = [
        "license.py",
        "license_test.go",
        "licenses.json",
        "LICENSE-2.0.c",
        "nolicense",
    ]
    files = {"LICENSE": FULL_LICENSE_TEXTS["MIT"]}
    for name in license_names + other_names:
        files |= {
            f"{name}/{name}": FULL_LICENSE_TEXTS["LGPL-3.0"],
            f"{name}/main.c": "",
        }
    licenses = detect_file_licenses(spark, files)
    assert [licenses[f"{name}/main.c"] for name in license_names + other_names] == [
        "LGPL-3.0"
    ] * 5 + ["MIT"] * 5


def test_license_grant_takes_precedence_over_all_rights_reserved(spark):
    header = "// Copyright 2020 The Example Authors.\n// All rights reserved.\n\npackage main"
    rows = [
        (1, "p/LICENSE", FULL_LICENSE_TEXTS["BSD-3-Clause"]),
        (2, "p/main.go", header),
        (3, "q/main.go", header),
        (4, "r/COPYING", "All rights reserved."),
        (5, "r/LICENSE", "Licensed under the ISC License."),
        (6, "r/main.go", ""),
    ]
    result_df = scan_licenses(make_df(spark, rows, FILES_SCHEMA)).filter(
        "path LIKE '%.go'"
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "license", "origin", "disputed")
    ) == [
        (2, "BSD-3-Clause", "inherited", False),
        (3, "LicenseRef-Proprietary", "header", False),
        (6, "ISC", "inherited", True),
    ]


def test_scan_matches_brute_force_cosine_and_ancestor_lookup(spark):
    rng = random.Random(0)
    templates = default_templates()
    folders = {
        "".join(rng.choices(["a/", "b/"], k=rng.randint(1, 6))) for _ in range(70)
    }
    files = {
        f"{folder}main.c": generate_prose(folder, 20) for folder in sorted(folders)
    }
    for folder, template in zip(
        rng.sample(sorted(folders), 18), reversed(TEMPLATES_BY_LENGTH)
    ):
        sampled_words = (word for word in template.text.split() if rng.random() < 0.99)
        files[f"{folder}LICENSE"] = " ".join(sampled_words)

    file_term_counts = [
        Counter(extract_terms(text.encode())) for text in files.values()
    ]
    template_term_counts = [
        Counter(extract_terms(template.text.encode())) for template in templates
    ]
    family_terms = {
        (t.family, term)
        for t, counts in zip(templates, template_term_counts)
        for term in counts
    }
    families_per_term = Counter(term for _, term in family_terms)
    num_docs = len(files) + len({family for family, _ in family_terms})
    idf = {
        term: math.log1p(
            num_docs / (n + sum(term in counts for counts in file_term_counts))
        )
        for term, n in families_per_term.items()
    }
    vocab = list(set().union(*file_term_counts, *template_term_counts))
    mean_idf = np.mean(
        [idf[term] for counts in template_term_counts for term in counts]
    )
    weights = np.array([idf.get(term, mean_idf) for term in vocab])

    def compute_normalized_tfidf(term_counts):
        tf = np.array([[counts[term] for term in vocab] for counts in term_counts])
        vectors = (tf > 0) * (1 + np.log(tf.clip(1))) * weights
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    similarities = dict(
        zip(
            files,
            compute_normalized_tfidf(file_term_counts)
            @ compute_normalized_tfidf(template_term_counts).T,
        )
    )
    rows = [(i, *file) for i, file in enumerate(files.items())]
    for row in scan_licenses(make_df(spark, rows, FILES_SCHEMA)).collect():
        candidate_paths = [
            f"{row.path[:end]}LICENSE" for end in range(row.path.rfind("/") + 1, -1, -2)
        ]
        nearest_path = next((path for path in candidate_paths if path in files), None)
        assert row.license_path == nearest_path
        if nearest_path:
            assert row.license == templates[similarities[nearest_path].argmax()].license
            assert row.similarity == pytest.approx(similarities[nearest_path].max())


def test_cosine_similarity_uses_corpus_wide_idf(spark):
    rows = [(1, "LICENSE", "Free use"), (2, "a", "use"), (3, "b/c", "use it")]
    results = scan_licenses(
        make_df(spark, rows, FILES_SCHEMA),
        [LicenseTemplate("Own", "free use forever")],
        0.5,
    ).collect()
    idf_free, idf_use, idf_forever = (
        math.log1p(4 / doc_freq) for doc_freq in (2, 4, 1)
    )
    cosine = math.hypot(idf_free, idf_use) / math.hypot(idf_free, idf_use, idf_forever)
    assert [row.similarity for row in results] == pytest.approx([cosine] * 3)
    assert sorted(row.origin for row in results) == [
        "inherited",
        "inherited",
        "license_file",
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, [], FILES_SCHEMA)).collect() == []
