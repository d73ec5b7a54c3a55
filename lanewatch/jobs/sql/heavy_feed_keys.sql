-- The heroes with at least 0.45% of all messages.
-- uses: hero_messages
SELECT game, name, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM hero_messages
GROUP BY game, name
QUALIFY messages >= 0.0045::DOUBLE * total_messages
