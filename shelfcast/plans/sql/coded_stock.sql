-- uses: stock_rows
WITH seen AS (
    SELECT
        list_sort(list_distinct(list(shop))) AS shops, list_sort(list_distinct(list(goods_code_1c))) AS products,
        list_sort(list_distinct(list(subgroup))) AS subgroups, list_sort(list_distinct(list(goods_group))) AS groups,
        list_sort(list_distinct(list(category))) AS categories
    FROM leftovers
    WHERE oper_day BETWEEN '2024-02-01' AND '2024-03-31'
), places AS (
    SELECT *, [
        list_position(shops, shop), list_position(products, goods_code_1c), list_position(subgroups, subgroup),
        list_position(groups, goods_group), list_position(categories, category)
    ] AS place
    FROM stock_rows, seen
)
SELECT
    oper_day, shop, goods_code,
    coalesce(place[1] - 1, len(shops), 0)::INT AS shop_code,
    coalesce(place[2] - 1, len(products), 0)::INT AS goods_code_1c_code,
    coalesce(place[3] - 1, len(subgroups), 0)::INT AS subgroup_code,
    coalesce(place[4] - 1, len(groups), 0)::INT AS goods_group_code,
    coalesce(place[5] - 1, len(categories), 0)::INT AS category_code,
    (5 - list_count(place))::INT AS unseen_count
FROM places
