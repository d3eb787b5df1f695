"""The template language: rendering, generation ranges, and what templates may not do."""

from __future__ import annotations

import pytest

from tarmac.llm.template import Constant, TemplateError, _Blocks, compile_template


@pytest.mark.parametrize("source, expected", [
    ("plain", "plain"), ("", ""), ("{{ 'a' + 1 }}{{ 1 + 2 }}", "a13"), ("{{ x.y }}|{{ x['y'] }}|{{ x.z }}|{{ nothing }}", "v|v||"),
    ("{% if x.y == 'v' and not z %}yes{% else %}no{% endif %}", "yes"), ("{% if z %}a{% elif 'v' in x.y %}b{% else %}c{% endif %}", "b"),
    ("{% for i in list %}{{ loop.index }}{{ i }}{% if not loop.last %}, {% endif %}{% endfor %}", "1p, 2q"),
    ("a {%- if true %} b {% endif -%} c", "a b c"), ("{# note #}{{ 'Up' | low }}{{ (x.y or 'w') | low }}", "upv"),
    ("{{ list[1] }}{{ list[7] }}{{ '{{' }}", "q{{"), ("{{ \"it's\\n\" }}", "it's\n")])
def test_rendering(source, expected):
    render = compile_template(source, {"low": str.lower})
    assert render(x={"y": "v"}, list=["p", "q"], z=None) == (expected, [])


def test_generation_ranges():
    render = compile_template("{% for t in ts %}<{% generation %}{{ t }}{% endgeneration %}>{% endfor %}")
    assert render(ts=["é😀", "", "abc"]) == ("<é😀><><abc>", [(1, 3), (5, 5), (7, 10)])


def test_constants_are_folded():
    nodes, _ = _Blocks("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% else %}d{% endif %}{# n #}e", {}).until()
    assert [node.value for node in nodes] == [Constant("abcde")]


@pytest.mark.parametrize("source", [
    "{% if x %}", "{% endif %}", "{% for i %}{% endfor %}", "{{ }}", "{{ x | unknown }}", "{{ x ( ) }}", "{{ 'a' 'b' }}", "{{ ; }}", "{% run x %}"])
def test_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)


@pytest.mark.parametrize("source", ["{{ x.__class__ }}", "{{ x['upper'] }}", "{% for c in x %}{% endfor %}", "{{ list }}"])
def test_python_objects_are_out_of_reach(source):
    with pytest.raises(TemplateError):
        compile_template(source)(x="text", list=["p"])
