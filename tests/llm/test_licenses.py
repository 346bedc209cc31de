import pytest

from kedai.llm.licenses import find_licenses, match_rules, sentence_ids

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
1. Redistributions of source code must retain the above copyright notice, this list of conditions.
2. Redistributions in binary form must reproduce the above copyright notice in the documentation."""
CASES = {
    "Text.\nReleased under the MIT License.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "It is under the GNU General Public License, version 2, or (at your option) any later version.": ["GPL-2.0-or-later"],
    BSD: ["BSD-2-Clause"],
    BSD + "\n3. Neither the name of the owner may be used to endorse or promote products.": ["BSD-3-Clause"],
    "SPDX-License-Identifier: ISC\ncode": ["ISC"],
    "A licence to drive. No warranty on the car.": [],
    "Licensed under the Apache License, Version 2.0. Released under the MIT License.": ["Apache-2.0", "MIT"],
}

GNU = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {1}General Public License for more details.
"""
#: Licence texts and notices in their usual wrapping.
STANDARD = {
    "MIT": """MIT License

Copyright (c) 2024 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.
""",
    "ISC": """Copyright (c) 2024 The Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "BSD-3-Clause": """Copyright (c) 2024 The Authors.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
  * Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.
  * Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution.
  * Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from
    this software without specific prior written permission.
""",
    "GPL-2.0-or-later": GNU.format(";", "", ";", 2),
    "GPL-3.0-or-later": GNU.format(":", "", ",", 3),
    "LGPL": GNU.format(";", "Lesser ", ";", 2.1),
    "AGPL-3.0": GNU.format(":", "Affero ", ",", 3),
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.
""",
    "Apache-2.0": """Copyright 2024 The Authors. All rights reserved.

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.
""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software.
""",
    "CC-BY-SA": """This work is licensed under the Creative Commons
Attribution-ShareAlike 4.0 International License. To view a copy of this
license, visit http://creativecommons.org/licenses/by-sa/4.0/.
""",
    "CC-BY": """By exercising the Licensed Rights (defined below), You accept and agree
to be bound by the terms and conditions of this Creative Commons
Attribution 4.0 International Public License ("Public License").
""",
}


NOTICES = {
    "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
    "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": ["MIT"],
    "Licensed under Apache-2.0.": ["Apache-2.0"],
    "The code is licensed under the GPLv3": ["GPL-3.0"],
    "It is licensed under the GPLv2+.": ["GPL-2.0-or-later"],
    "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
    """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
""": ["Apache-2.0"],
    """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

""" + GNU.format(":", "", ",", 3): ["GPL-3.0"],
    """This work is licensed under a Creative Commons
Attribution-NonCommercial-ShareAlike 4.0 International License.""": ["CC-BY-NC-SA"],
    "This work is licensed under CC BY-ND 4.0.": ["CC-BY-ND"],
    "Licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License (CC BY-ND 4.0).": ["CC-BY-ND"],
    "The data is released under CC0 1.0 Universal.": ["CC0-1.0"],
    """To the extent possible under law, the author has waived all copyright
and related or neighboring rights to this work.""": ["CC0-1.0"],
    """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/""": ["EPL-2.0"],
    """Distributed under the Boost Software License, Version 1.0.
   (See accompanying file LICENSE_1_0.txt or copy at
         https://www.boost.org/LICENSE_1_0.txt)""": ["BSL-1.0"],
    """This software is provided 'as-is', without any express or implied
warranty.  In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""": ["Zlib"],
    """Permission to use, copy, modify, and/or distribute this software for
any purpose with or without fee is hereby granted.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES""": ["0BSD"],
    "This project is not released under the MIT License.": [],
    "The fonts aren't licensed under the Apache License, Version 2.0.": [],
    "It is licensed not only under the MIT License.": ["MIT"],
    "Most students are under the MIT dome; a licence is not needed.": [],
}


@pytest.mark.parametrize("text", NOTICES)
def test_usual_notices_and_denials(text):
    assert match_rules(sentence_ids(text)) == NOTICES[text]


def test_clashing_columns(documents):
    docs = documents(["Released under the MIT License."]).selectExpr("*", "1 as licenses", "2 as sentence_ids", "3 as `the text`")
    assert find_licenses(docs).first().licenses == ["MIT"]


@pytest.mark.parametrize("licence", STANDARD)
@pytest.mark.parametrize("margin", ["", "    ", " * ", "# ", "// "])
def test_standard_texts_in_their_usual_wrapping(licence, margin):
    text = "".join(margin + line for line in STANDARD[licence].splitlines(keepends=True))
    assert match_rules(sentence_ids(text)) == [licence]


def test_rules_on_known_texts(documents):
    rows = find_licenses(documents([*CASES, None, "", "word " * 50_000])).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [*CASES.values(), [], [], []]


def test_empty_table(documents):
    assert find_licenses(documents([])).count() == 0
