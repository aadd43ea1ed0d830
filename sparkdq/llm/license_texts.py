"""Texts of widely used licences and of the notices that refer to them, by SPDX identifier.

Long licences are files of the folder ``licenses``, named by identifier.  Placeholders for
names and years stand in copyright lines only, which comparison ignores.
"""

from __future__ import annotations

import re
from pathlib import Path

_MIT_GRANT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software \
and associated documentation files (the "Software"), to deal in the Software without \
restriction, including without limitation the rights to use, copy, modify, merge, publish, \
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the \
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or \
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING \
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND \
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, \
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, \
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or \
without fee is hereby granted, provided that the above copyright notice and this permission \
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS \
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE \
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES \
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, \
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE \
OF THIS SOFTWARE."""

_APACHE_NOTICE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except \
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the \
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either \
express or implied. See the License for the specific language governing permissions and \
limitations under the License."""

# Addresses of the Free Software Foundation, which copies of its licences give or leave out.
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,? MA\s+02110-1301,?\s+USA")
_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
    "",
)
_END = "END OF TERMS AND CONDITIONS"
_SHORT = 5000  # characters; shorter licences are copied with dashes in place of list numbers


def _copies(text: str) -> set[str]:
    """A licence in the forms in which it is handed on, with and without its appendix."""
    terms, end, _ = text.partition(_END)
    forms = {text, terms, terms + end}
    forms |= {_ADDRESS.sub(address, form) for form in forms for address in _ADDRESSES}
    if len(text) < _SHORT:
        forms |= {re.sub(r"(?m)^\s*\d\.\s", "", form) for form in forms}
    return forms


def _full_texts() -> list[tuple[str, str]]:
    files = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    return [(file.name.removesuffix(".txt").removesuffix(".regents"), text)
            for file in files for text in sorted(_copies(file.read_text("utf-8")))]


LICENSE_TEXTS: list[tuple[str, str]] = [
    *_full_texts(),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "ISC License\n" + _ISC),
    ("ISC", _ISC),
    ("MIT", "MIT License\n" + _MIT_GRANT),
    ("MIT", _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
]
