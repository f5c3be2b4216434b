"""CRF features for each block, derived from its text, its ancestors' tags and names, and its position on the page.

Positions are relative to the page's *main region*, the region that most resembles an article body.
"""

from collections import Counter
from itertools import pairwise

from spendloom.llm.html_blocks import HEADING_TAGS, Block, Element
from spendloom.llm.html_names import CONTENT, get_name_keys

JOINT_KINDS = 3
FIRST, NEW_REGION, SAME_REGION = range(JOINT_KINDS)

# Maximum number of nearest named ancestors that contribute to a block's features.
_NAMED_ANCESTORS = 6


def extract_features(blocks: list[Block]) -> tuple[list[list[str]], list[int]]:
    """Return each block's feature names and the type of its transition from the previous block."""
    if not blocks:
        return [], []
    regions = _find_regions(blocks)
    main_region = _MainRegion(blocks, regions)
    features = [
        _text_features(block) + main_region.place_features(block, region)
        for block, region in zip(blocks, regions)
    ]
    transitions = [
        SAME_REGION if previous is current else NEW_REGION
        for previous, current in pairwise(regions)
    ]
    for block_features, (block, next_block), transition in zip(
        features, pairwise(blocks), transitions
    ):
        if block.element.block.tag in HEADING_TAGS - {"h1"}:
            block_features.append(
                f"heads={transition},furniture={next_block.element.furniture is not block.element.furniture}"
            )
    return features, [FIRST, *transitions]


def _find_regions(blocks: list[Block]) -> list[Element]:
    """Return each block's region. A plain ``div`` with a same-class or ``h1`` sibling is treated as a paragraph."""
    containers = [block.element.block for block in blocks]
    sibling_counts = Counter(
        (container.parent, container.kind) for container in set(containers)
    )
    title_parents = {
        container.parent for container in containers if container.tag == "h1"
    }

    def get_region(block: Block, container: Element) -> Element:
        is_plain_div = (
            container.tag == "div"
            and container.furniture is not container
            and block.linked < 1
        )
        is_paragraph = is_plain_div and (
            sibling_counts[container.parent, container.kind] > 1
            or container.parent in title_parents
        )
        return container.parent.region if is_paragraph else container.region

    return list(map(get_region, blocks, containers))


def _text_features(block: Block) -> list[str]:
    return [
        "bias",
        f"length={min(len(block.text).bit_length(), 9) // 2}",
        f"linked={round(block.linked * 3)}",
        f"sentence={block.text[-1] in '.!?'}",
        f"copyright={'©' in block.text}",
    ]


class _MainRegion:
    """The region with the most non-link text, weighted by the surrounding markup."""

    def __init__(self, blocks: list[Block], regions: list[Element]):
        title_regions = {
            region
            for block, region in zip(blocks, regions)
            if "h1" in block.element.tags
        }
        region_scores = Counter()
        kind_scores = Counter()
        self._lengths = Counter()
        self._prose = Counter()
        for block, region in zip(blocks, regions):
            element = block.element
            markup_factor = (0.01 if element.furniture else 1) * (
                4 if element.role == CONTENT else 1
            )
            markup_factor *= (
                5 if region in title_regions or region.parent in title_regions else 1
            )
            weight = len(block.text) * (1.01 - block.linked) * markup_factor
            region_scores[region] += weight
            self._lengths[region] += len(block.text)
            self._prose[region] += (
                len(block.text)
                * (1 - block.linked)
                * (element.block.tag not in HEADING_TAGS)
            )
            kind_scores[region, element.block.kind] += weight * (
                element.block.tag not in HEADING_TAGS
            )
        self._region = ancestor = max(region_scores, key=region_scores.get)
        self._is_titled = (
            self._region in title_regions or self._region.parent in title_regions
        )
        self._everything = (
            blocks[0].element.meet(blocks[-1].element) if len(blocks) > 1 else None
        )
        _, self._usual_kind = max(
            (pair for pair in kind_scores if pair[0] is self._region),
            key=kind_scores.get,
        )
        self._meetings = {}
        self._branches = {}
        self._towards_core = {}
        while ancestor:
            self._meetings[ancestor] = self._towards_core[ancestor.parent] = ancestor
            ancestor = ancestor.parent

    def place_features(self, block: Block, region: Element) -> list[str]:
        """Return features for a block's ancestor tags and its distance from and similarity to the main region."""
        element, main_region = block.element, self._region
        common_ancestor = self._meeting(element)

        def get_scope(ancestor: Element | None) -> str:
            return (
                "none"
                if ancestor is None
                else "own" if ancestor.depth > common_ancestor.depth else "shared"
            )

        wraps_page = (
            bool(element.furniture and self._everything)
            and element.furniture.depth <= self._everything.depth
        )
        in_same_article = (
            element.landmark is main_region.landmark and "article" in element.tags
        )
        position = (
            "in"
            if region is main_region
            else (
                "article"
                if in_same_article
                else f"up{min(main_region.depth - common_ancestor.depth, 3)}"
            )
        )
        boilerplate_scope = get_scope(element.furniture)
        in_form = bool(element.furniture) and element.furniture.tag == "form"
        return [
            *(f"above={tag}" for tag in element.tags - {"html", "body"}),
            f"place={position},tag={element.block.tag}",
            f"place={position},usual={element.block.kind == self._usual_kind}",
            f"place={position},down={min(max(region.depth - common_ancestor.depth, 0), 3)},alike={region.kind == main_region.kind}",
            f"place={position},heading={element.block.tag in HEADING_TAGS},title={element.block.tag == 'h1'}",
            f"place={position},furniture={boilerplate_scope},linked={block.linked > 0.5}",
            f"furniture={boilerplate_scope}",
            f"furniture={boilerplate_scope},wraps={wraps_page},titled={self._is_titled}",
            f"furniture={boilerplate_scope},role={element.role},form={in_form}",
            f"landmark={get_scope(element.landmark)},core={main_region.landmark is not None}",
            f"core={main_region.landmark and main_region.landmark.tag},same={element.landmark is main_region.landmark}",
            *self._name_features(block, region, common_ancestor, position),
        ]

    def _name_features(
        self, block: Block, region: Element, common_ancestor: Element, position: str
    ) -> list[str]:
        """Return features for the names below the common ancestor and whether the branch matches the main region's."""
        named_ancestors = []
        ancestor = block.element.named
        while (
            ancestor
            and ancestor.depth > common_ancestor.depth
            and len(named_ancestors) < _NAMED_ANCESTORS
        ):
            named_ancestors.append(ancestor)
            ancestor = ancestor.parent.named
        share_bucket = min(
            (
                int(element.share * 5)
                for element in named_ancestors
                if element.share is not None
            ),
            default=None,
        )
        branch = self._branches.get(block.element)
        main_branch = self._towards_core.get(common_ancestor)
        is_peer = bool(branch and main_branch) and (
            branch.kind,
            bool(branch.names),
        ) == (main_branch.kind, bool(main_branch.names))
        return [
            *get_name_keys(
                name
                for element in named_ancestors
                if element.share is not None
                for name in element.names
            ),
            f"share={share_bucket},place={position},heading={block.element.block.tag in HEADING_TAGS}",
            f"peer={is_peer},direct={region is branch},linked={block.linked > 0.5}",
            f"prose={self._prose[region] > 0.7 * self._lengths[region]},peer={is_peer},core={region is self._region}",
        ]

    def _meeting(self, element: Element) -> Element:
        """Return the lowest common ancestor with the main region, caching paths so each is traversed only once."""
        path = [element]
        while path[-1] not in self._meetings:
            path.append(path[-1].parent)
        if len(path) > 1:
            self._branches.update(
                dict.fromkeys(path[:-1], self._branches.get(path[-1], path[-2]))
            )
            self._meetings.update(dict.fromkeys(path, self._meetings[path[-1]]))
        return self._meetings[element]
