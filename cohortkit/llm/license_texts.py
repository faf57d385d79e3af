"""Published wording of licenses and notices, with markup for what may differ.

``[[...]]`` marks words that may be left out, ``{{n}}`` up to n words of any kind.
"""

_MIT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
        "of the software and to permit persons to whom the software is furnished to do so ")
_MIT_CONDITION = ("subject to the following conditions the above copyright notice and this permission notice "
                  "[[including the next paragraph]] shall be included in all copies or substantial portions of "
                  "the software ")
_MIT_WARRANTY = ("the software is provided as is without warranty of any kind express or implied including but not "
                 "limited to the warranties of merchantability fitness for a particular purpose and "
                 "[[noninfringement]] [[non infringement]] in no event shall {{12}} be liable for any claim damages "
                 "or other liability whether in an action of contract tort or otherwise arising from out of or in "
                 "connection with the software or the use or other dealings in the software")

_ISC = ("permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is "
        "hereby granted ")
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies "
_ISC_WARRANTY = ("the software is provided as is and {{12}} disclaims all warranties with regard to this software "
                 "including all implied warranties of merchantability and fitness in no event shall {{12}} be liable "
                 "for any special direct indirect or consequential damages or any damages whatsoever resulting from "
                 "loss of use data or profits whether in an action of contract negligence or other tortious action "
                 "arising out of or in connection with the use or performance of this software")

_BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met {{1}} redistributions of source code must retain the above copyright "
        "notice this list of conditions and the following disclaimer {{1}} redistributions in binary form must "
        "reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution ")
_BSD_ADVERTISING = ("{{1}} all advertising materials mentioning features or use of this software must display the "
                    "following acknowledgement this product includes software developed by {{20}} ")
_BSD_NAMES = ("{{1}} neither the name of {{12}} nor the names of [[its]] [[their]] contributors may be used to endorse "
              "or promote products derived from this software without specific prior written permission ")
_BSD_WARRANTY = ("this software is provided by {{12}} as is and any express or implied warranties including but not "
                 "limited to the implied warranties of merchantability and fitness for a particular purpose are "
                 "disclaimed in no event shall {{12}} be liable for any direct indirect incidental special exemplary "
                 "or consequential damages including but not limited to procurement of substitute goods or services "
                 "loss of use data or profits or business interruption however caused and on any theory of liability "
                 "whether in contract strict liability or tort including negligence or otherwise arising in any way "
                 "out of the use of this software even if advised of the possibility of such damage")

_APACHE = ("licensed under the apache license version 2 0 the license you may not use this file except in compliance "
           "with the license you may obtain a copy of the license at [[http]] [[https]] www apache org licenses "
           "license 2 0 [[txt]] [[html]] unless required by applicable law or agreed to in writing software "
           "distributed under the license is distributed on an as is basis without warranties or conditions of any "
           "kind either express or implied see the license for the specific language governing permissions and "
           "limitations under the license")
_MPL = ("this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
        "not distributed with this file you can obtain one at [[http]] [[https]] [[www]] mozilla org mpl 2 0")

#: GNU licenses: the words before "general public license", and the version.
_GNU = {"gpl-2.0": ("gnu", "2"), "gpl-3.0": ("gnu", "3"), "lgpl-2.1": ("gnu lesser", "2 1"),
        "lgpl-3.0": ("gnu lesser", "3"), "agpl-3.0": ("gnu affero", "3")}


def _gnu_terms(name: str, version: str) -> str:
    return (f"terms of the {name} general public license as published by the free software foundation [[either]] "
            f"version {version} [[of the license]] [[or at your option any later version]]")


def _gnu_notice(name: str, version: str) -> str:
    return (f"free software you can redistribute it and or modify it under the {_gnu_terms(name, version)} {{{{8}}}} is "
            "distributed in the hope that it will be useful but without any warranty without even the implied "
            "warranty of merchantability or fitness for a particular purpose see the "
            f"{name} general public license for more details")


#: Whole license texts and standard notices.
TEXTS = {
    "mit": [_MIT + _MIT_CONDITION + _MIT_WARRANTY],
    "mit-0": [_MIT + _MIT_WARRANTY],
    "isc": [_ISC + _ISC_CONDITION + _ISC_WARRANTY],
    "0bsd": [_ISC + _ISC_WARRANTY],
    "bsd": [f"{_BSD}[[{_BSD_NAMES}]]{_BSD_WARRANTY}"],
    "bsd-4-clause": [_BSD + _BSD_ADVERTISING + _BSD_NAMES + _BSD_WARRANTY],
    "apache-2.0": [_APACHE],
    "mpl-2.0": [_MPL],
} | {label: [_gnu_notice(*of)] for label, of in _GNU.items()}
#: Short statements that a license applies.
MENTIONS = {
    "apache-2.0": ["licensed under the apache license version 2 0 [[the license]]"],
    "cc-by": ["licensed under [[a]] [[the]] cc by {{1}} 0",
              "licensed under [[a]] [[the]] creative commons attribution {{2}} international license"],
    "cc-by-nc": ["licensed under [[a]] [[the]] cc by nc [[{{1}} 0]]"],
    "mit": ["released under the mit license", "licensed under the mit license"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "copyright": ["copyright [[c]] {{6}} all rights reserved"],
} | {label: [f"licensed under the [[terms of the]] {name} general public license version {version}",
             _gnu_terms(name, version)] for label, (name, version) in _GNU.items()}
