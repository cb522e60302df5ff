-- with vaccination_cards
SELECT id, page, card[page * 50 - 49 : page * 50] AS card
FROM (SELECT *, unnest(generate_series(1, (doses + 49) // 50)) AS page FROM vaccination_cards)
