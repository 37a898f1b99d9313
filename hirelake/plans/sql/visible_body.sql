-- An expression: body without its comments and its head, script and style elements.
regexp_replace(body, '(?is)<!--.*?(-->|$)|<head[\s>].*?(</head>|$)'
    || '|<script[\s>].*?(</script>|$)|<style[\s>].*?(</style>|$)', '', 'g')
