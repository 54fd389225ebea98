"""Licences in their standard texts, wrapped in many ways, and in sentences made up here that name them."""

import textwrap

from firmscope.llm.licences import scan_licences


def docs_of(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' AS sentences", "1 AS licences")


def test_known_licences(spark):
    texts = [
        (1, "Some text.\nReleased under the MIT License.\nMore."), (2, "Licensed under the Apache License, Version 2.0."),
        (3, "This work is licensed under the GNU General Public License, version 3."), (4, "We licensed a song."), (5, None),
        (6, "Licensed under CC BY-NC 4.0. All rights reserved."),
        (7, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software to deal in it. "
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'),
    ]
    got = {r["doc_id"]: r["licences"] for r in scan_licences(docs_of(spark, texts)).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["GPL-3.0"], 4: [], 5: [], 6: ["CC-BY-NC", "all rights reserved"], 7: ["MIT"]}


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
GNU = """This program is free software%s you can redistribute it and/or modify it under the terms of the GNU %s Public License as published by the Free Software Foundation%s either version %s of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU %s Public License for more details.

You should have received a copy of the GNU %s Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
STANDARD_TEXTS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""),
    ("BSD-2-Clause", BSD % ""),
    ("BSD-3-Clause", BSD % "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"),
    ("GPL-3.0", GNU % (":", "General", ",", "3", "General", "General")),
    ("GPL-2.0", GNU % (";", "General", ";", "2", "General", "General")),
    ("LGPL-2.1", GNU % (";", "Lesser General", ";", "2.1", "Lesser General", "Lesser General")),
    ("LGPL-3.0", GNU % (":", "Lesser General", ",", "3", "Lesser General", "Lesser General")),
    ("AGPL-3.0", GNU % (":", "Affero General", ",", "3", "Affero General", "Affero General")),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"""),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this collection of made-up notes."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


def test_standard_licence_texts_however_wrapped(spark):
    texts, want = [], {}
    for licence, text in STANDARD_TEXTS:
        for width in (40, 63, 72, 79, 2000):
            for sign in ("", " * "):
                lines = [line for part in text.split("\n") for line in textwrap.wrap(part, width) or [""]]
                want[len(texts)] = (licence, width, sign, [licence])
                texts.append((len(texts), "A heading\n" + "\n".join((sign + line).rstrip() for line in lines)))
    got = {r["doc_id"]: r["licences"] for r in scan_licences(docs_of(spark, texts)).collect()}
    assert [(*own[:3], got[i]) for i, own in want.items() if got[i] != own[3]] == []


NAMED = [
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]), ("# SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)", ["BSD-3-Clause", "GPL-2.0"]),
    ("The code is MIT licensed.", ["MIT"]), ("Intro.\nLicense: LGPL-2.1", ["LGPL-2.1"]), ("Released under GPLv3.", ["GPL-3.0"]),
    ("This crate is dual licensed under the MIT License or the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
    ("MIT License\n\nCopyright (c) 2020 A. Nonymous\n", ["MIT"]), ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n", ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nText", ["GPL-3.0"]), ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1.", ["OFL-1.1"]), ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"]),
    ("This code is not licensed under the MIT License.", []), ("This code is not\nlicensed under the MIT License.", []), ("The code is no longer available under the GPL.", []),
    ("We chose between the MIT License and others.", []), ("The driving license is new.", []), ("License: none that we know of", []), ("license " * 5000, []),
]


def test_licences_that_are_only_named(spark):
    got = {r["doc_id"]: sorted(r["licences"]) for r in scan_licences(docs_of(spark, list(enumerate(text for text, _ in NAMED)))).collect()}
    assert [(text[:80], got[i]) for i, (text, want) in enumerate(NAMED) if got[i] != want] == []
