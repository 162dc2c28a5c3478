from tests.llm.documents import documents, odd_rows
from tidemark.llm.license_rules import SENTENCES, find_licenses

MIT = f"{SENTENCES['mit-grant']}\n\n{SENTENCES['mit-notice']}"


def found(spark, *texts):
    rows = find_licenses(documents(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])).collect()
    return {(row.doc_id, row.license, row.times) for row in rows}


def test_notices_and_wrapped_licence_texts_are_recognised(spark):
    wrapped = "\n".join(" * " + line for line in MIT.replace(", ", ",\n").split("\n")).replace(" * ", "")
    texts = ["Some words\nReleased under the MIT License.\nmore words", wrapped, "# Licensed under CC BY-NC 4.0.", "licensed under cc by-nc 4.0! " * 3]
    assert found(spark, *texts) == {(0, "MIT", 1), (1, "MIT", 1), (2, "CC-BY-NC-4.0", 1), (3, "CC-BY-NC-4.0", 3)}


def test_sentences_count_only_in_the_order_of_a_rule(spark):
    parts = [SENTENCES[f"bsd-{name}"] for name in ("conditions", "source", "binary", "endorse")]
    assert found(spark, "\n\n".join(parts), "\n\n".join(parts[:3]), "\n\n".join(parts[:2]), "\n\n".join(reversed(parts))) == {
        (0, "BSD-3-Clause", 1),
        (1, "BSD-2-Clause", 1),
    }
    assert found(spark, SENTENCES["mit-notice"] + "\n" + SENTENCES["mit-grant"]) == set()


def test_odd_rows_and_texts_that_only_mention_licences(spark):
    assert find_licenses(documents(spark, odd_rows())).count() == 0
    assert find_licenses(documents(spark, [])).count() == 0
    assert found(spark, "He was licensed under protest.", "A license, version 3.", SENTENCES["mit-grant"][:-20]) == set()


GPL3_HEADER = """\
# This file is part of a program.
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""

BSD_NUMBERED = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""

BSD_ENDORSE = """\
3. Neither the name of Example Inc. nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific
   prior written permission.
"""

MIT_COMMENT = """\
/*
 * Copyright (c) 2020 Example Authors
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software.
 */
"""


def test_wrapped_numbered_and_commented_licence_texts(spark):
    one_line_each = "\n".join([SENTENCES["bsd-conditions"], *(f"{n}. {SENTENCES[f'bsd-{name}']}" for n, name in enumerate(("source", "binary"), 1))])
    texts = [GPL3_HEADER, BSD_NUMBERED, BSD_NUMBERED + BSD_ENDORSE, MIT_COMMENT, MIT_COMMENT.replace(" *", "#"), one_line_each]
    wanted = ["GPL-3.0-or-later", "BSD-2-Clause", "BSD-3-Clause", "MIT", "MIT", "BSD-2-Clause"]
    assert found(spark, *texts) == {(i, licence, 1) for i, licence in enumerate(wanted)}


def test_other_common_licences_and_full_texts(spark):
    lgpl = """\
This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    wanted = [
        (GPL3_HEADER.replace(":", ";").replace("Foundation,", "Foundation;").replace("version 3", "version 2"), "GPL-2.0-or-later"),
        (lgpl, "LGPL-2.1-or-later"),
        (GPL3_HEADER.replace("GNU General", "GNU Affero General"), "AGPL-3.0-or-later"),
        ("it is free; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.", "GPL-2.0-only"),
        ('0. Definitions.\n\n  "This License" refers to version 3 of the GNU General Public License.\n\nHow to apply:\n\n' + GPL3_HEADER, "GPL-3.0-only"),
        ('      "License" shall mean the terms and conditions for use, reproduction,\n      and distribution as defined by Sections 1 through 9 of this document.', "Apache-2.0"),
        ("// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed", "MPL-2.0"),
        (SENTENCES["isc-grant"], "ISC"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details", "MIT"),
        ("Licensed under the GNU General Public License v3.0 or later.", "GPL-3.0-or-later"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ]
    assert found(spark, *(text for text, _ in wanted)) == {(i, licence, 1) for i, (_, licence) in enumerate(wanted)}


def test_spdx_lines_name_their_licences(spark):
    texts = ["/* SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0 */", "# SPDX-License-Identifier: (MIT OR apache-2.0)\nimport os", "SPDX-License-Identifier: NONE", "<!-- SPDX-License-Identifier: EUPL-1.2-->"]
    assert found(spark, *texts) == {(0, "GPL-2.0-or-later", 1), (1, "MIT", 1), (1, "Apache-2.0", 1), (3, "EUPL-1.2", 1)}


FOUNDATION_HEADER = """\
# Licensed to an example foundation under one
# or more contributor license agreements.  See the NOTICE file
# distributed with this work for additional information
# regarding copyright ownership.  The foundation licenses this file
# to you under the Apache License, Version 2.0 (the
# "License"); you may not use this file except in compliance
# with the License.  You may obtain a copy of the License at
"""

ECLIPSE_HEADER = """\
/********************************************************************************
 * Copyright (c) 2020 Example Authors
 *
 * This program and the accompanying materials are made available under the
 * terms of the Eclipse Public License 2.0 which is available at
 * https://www.eclipse.org/legal/epl-2.0/
 *
 * Contributors: someone
 ********************************************************************************/
"""


def test_notices_that_end_a_longer_sentence(spark):
    copyright_above = MIT_COMMENT.replace("Example Authors\n *\n", "Example Authors\n")
    assert copyright_above != MIT_COMMENT
    go = "// Copyright 2020 The Example Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\n\npackage x"
    texts = [FOUNDATION_HEADER, copyright_above, copyright_above.replace(" *", ""), go, ECLIPSE_HEADER, MIT.replace("Permission", "Copyright 2020 by someone\nPermission", 1)]
    wanted = ["Apache-2.0", "MIT", "MIT", "BSD-3-Clause", "EPL-2.0", "MIT"]
    assert found(spark, *texts) == {(i, licence, 1) for i, licence in enumerate(wanted)}
