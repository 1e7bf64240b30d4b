"""License notices in the wording that source files and license texts use."""

import pyarrow as pa
import pytest

from ctrlab.llm.licenses import NOTICES, NoticeIndex

GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {kind}General Public License as published by
# the Free Software Foundation, either version {version} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
# implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {kind}General Public License for more details."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""
THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""


def gnu(kind, version):
    return GNU.format(kind=kind, version=version)


@pytest.mark.parametrize(("text", "expected"), [
    (gnu("", "3"), "GPL-3.0"), (gnu("", "2"), "GPL-2.0"), (gnu("Lesser ", "3"), "LGPL-3.0"),
    (gnu("Lesser ", "2.1"), "LGPL-2.1"), (gnu("Affero ", "3"), "AGPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007", "GPL-3.0"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999", "LGPL-2.1"),
    (BSD.format(third=""), "BSD-2-Clause"), (BSD.format(third=THIRD), "BSD-3-Clause"),
    (BSD[:180], "BSD-2-Clause OR BSD-3-Clause"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy", "Unlicense"),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
     "CC0-1.0"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file', "Apache-2.0"),
])
def test_usual_wording_names_one_license(text, expected):
    texts = pa.array(["some words before " * 9 + text + " and after" * 9])
    assert [name for _, name, *_ in NoticeIndex(NOTICES).find(texts)] == [expected]
